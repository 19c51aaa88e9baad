"""Removal of lines that repeat, exactly or with a few edits, by SQL expressions.

A line is cut into one segment more than the edits allowed, so a line within
that distance holds at least one segment unchanged, and not far from its place.
Segments are as long as the line's length, rounded down, allows. The first half
of them is laid from the line's start and the rest from its end, where edits
elsewhere move them least. Each line looks up only those of its own substrings
that can still lie on the way to an allowed distance. Lines that meet in the
index are compared with a banded bit-parallel edit distance.

The same is done with words in place of characters: a changed word is many
edits but one change, and longer lines may have more of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import saved

#: Edits between two lines that still count as one.
EDITS = 1
#: Shorter lines must be equal to count as one: an edit there is a different line.
SHORTEST = 24
#: From so many words on, lines count as one if so many words are changed, added or left out.
CHANGED_WORDS = ((8, 1), (24, 2), (48, 3))
#: Bits in one row of the bitmap of wanted lines (4 KB), the most that all have (64 MB), and how many there are for each line.
ROW_BITS, MOST_BITS, LINE_BITS = 1 << 15, 1 << 29, 64


def _keys(size: Column, piece: Callable[[Column, Column], Column], edits: int, least: int,
          above: int = 1 << 30) -> tuple[Column, Column]:
    """The keys of a line's segments, and further ones under which it finds lines within ``edits`` that are not longer.

    ``piece`` cuts a segment out by its start, from 1, and its length. Only lines
    of a size from ``least`` to below ``above`` are indexed. For some unchanged segment
    ``i``, at most ``i`` edits lie before it and ``edits - i`` after it; that
    bounds its shift from the nearer end.
    """
    step = 2 << edits
    rounded, before = (n - F.pmod(n, F.lit(step)) for n in (size, size - edits))

    def key(rounded: Column, i: int, shift: int) -> Column:
        length = F.floor(rounded / (edits + 1))
        start = i * length if 2 * i <= edits else size - (edits + 1 - i) * length
        return F.xxhash64(rounded, F.lit(i), piece(F.greatest(F.lit(1), start + 1 + shift), length))

    indexed, near = size.between(least, above - 1), size.between(least, above - 1 + edits)
    reach = {i: min(i, edits - i) for i in range(edits + 1)}
    places = [(i, shift) for i, most in reach.items() for shift in range(-most, most + 1)]
    own = _if(indexed, [key(rounded, i, 0) for i in reach])
    further = F.concat(_if(near & ~indexed, [key(rounded, i, 0) for i in reach]),
                       _if(near, [key(rounded, i, shift) for i, shift in places if shift]),
                       _if(near & (before < rounded), [key(before, i, shift) for i, shift in places]))
    return own, further


def _if(condition: Column, keys: list[Column]) -> Column:
    """``keys`` as an array where the condition holds, and an empty one elsewhere."""
    none = F.array().cast("array<bigint>")
    return F.when(condition, F.array(*keys)).otherwise(none) if keys else none


def _line_keys(line: Column, words: Column, edits: int, shortest: int,
               changed: tuple[tuple[int, int], ...]) -> tuple[Column, Column]:
    """Keys of a line's segments of letters and of hashed words, and the further ones to look up."""
    found = [_keys(F.char_length(line), lambda start, length: F.substring(line, start, length), edits, shortest)]
    # An edit changes two words at most, so where so many may change, words alone find all.
    covered = [least for least, most in changed if most >= 2 * edits]
    if covered:
        brief = F.size(words) < min(covered) + edits
        found = [tuple(F.when(brief, keys).otherwise(F.array().cast("array<bigint>")) for keys in found[0])]
    for (least, most), (above, _) in zip(changed, [*changed[1:], (1 << 30, 0)]):
        cut = lambda start, length: F.slice(words, start.cast("int"), length.cast("int"))
        found.append(_keys(F.size(words), cut, most, least, above))
    own, further = zip(*found)
    return F.concat(*own), F.concat(*further)


def _word_marks(hashes: str, grouping: int = 0) -> Column:
    """For each of 64 groups of words, whether a line has an odd number of them: a changed word turns two bits at most.

    Each ``grouping``, up to 9, has other groups. Changes within one group do not show, but seldom in several groupings.
    """
    return F.expr(f"aggregate({hashes}, 0L, (s, w) -> s ^ shiftleft(1L, cast(shiftright(w, {6 * grouping}) & 63 as int)))")


def within(a: str, b: str, edits: int, allowed: str | None = None) -> Column:
    """Whether the edit distance of two columns of letters or words is at most ``edits``.

    ``allowed`` can set a lower bound for each row. Both are arrays longer than ``edits``, of lengths at most ``edits`` apart.
    A column of the distance matrix is kept as differences down a band of
    ``2 * edits + 1`` cells, one bit each, and updated by a few operations.
    """
    width = 2 * edits + 1
    full, top = (1 << width) - 1, 2 * edits
    match = " | ".join(f"if(get({a}, j - {edits + 1} + {bit}) = get({b}, j - 1), {1 << bit}L, 0L)" for bit in range(width))
    # The band's last cell runs down its diagonal to the last row, then along that row.
    step = f"""
        transform(array(named_struct('s', s, 'j', j, 'x', {match})), r -> transform(array(named_struct(
          'r', r, 'd', ((((r.x & r.s.vp) + r.s.vp) ^ r.s.vp) | r.x | r.s.vn) & {full}L)), q -> transform(array(
          named_struct('q', q, 'hp', q.r.s.vn | (~(q.d | q.r.s.vp) & {full}L), 'hn', q.d & q.r.s.vp)), h ->
          named_struct(
            'vp', h.hn | (~(shiftright(h.q.d, 1) | h.hp) & {full}L),
            'vn', shiftright(h.q.d, 1) & h.hp,
            'dist', h.q.r.s.dist + if(j + {edits} <= size({a}), 1 - (shiftright(h.q.d, {top}) & 1L),
              (shiftright(h.hp, greatest(0, size({a}) - j + {edits})) & 1L)
              - (shiftright(h.hn, greatest(0, size({a}) - j + {edits})) & 1L))))[0])[0])[0]"""
    start = f"named_struct('vp', {full - ((1 << edits) - 1)}L, 'vn', 0L, 'dist', {edits}L)"
    return F.expr(f"aggregate(sequence(1, size({b})), {start}, (s, j) -> {step}, s -> s.dist <= {allowed or edits})")


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank, with its place."""
    return (docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("no", "line"))
            .where(F.trim("line") != "").withColumn("place", F.struct("doc_id", "text_key", "no"))
            .withColumn("key", F.struct(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each line whose place is in the only column of ``wanted``, and of a few others.

    A bitmap of the places' hashes goes to where the documents are read, so only
    about the lines that are wanted are moved. It has a fixed most size; past
    that, more lines come along.
    """
    size = min(MOST_BITS, (wanted.count() * LINE_BITS // ROW_BITS + 1) * ROW_BITS)
    bit = lambda place: F.pmod(F.xxhash64(place), F.lit(size))
    row, at = (lambda place: F.floor(bit(place) / ROW_BITS)), (lambda place: bit(place) % ROW_BITS)
    bitmap = (wanted.toDF("wanted").groupBy(row("wanted").alias("row"))
              .agg(F.bitmap_construct_agg(at("wanted")).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (at("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    lines = _lines(docs).select("place", "line").join(F.broadcast(bitmap), row("place") == F.col("row"))
    return saved(lines.where(F.getbit(byte, (at("place") % 8).cast("int")) == 1).select("place", "line")
                 .dropDuplicates(["place"]), "repeated_lines")


def _repeats(pairs: DataFrame, texts: DataFrame, edits: int, shortest: int,
             changed: tuple[tuple[int, int], ...]) -> DataFrame:
    """The later lines ``b`` of those ``pairs`` that are near; ``gap`` is the number of marks in which a pair differs."""
    def near(pairs: DataFrame, separator: str, allowed: str, most: int) -> DataFrame:
        parts = F.split("line", separator)
        return (pairs.join(texts.select(F.col("place").alias("a"), parts.alias("x")), "a")
                .join(texts.select(F.col("place").alias("b"), parts.alias("y")), "b")
                .where(F.expr(f"abs(size(x) - size(y)) <= {allowed}") & within("x", "y", most, allowed))
                .select("b").distinct())

    letters = pairs.where(F.col("gap") <= 3 * edits)
    long = f"if(least(size(x), size(y)) >= {shortest}, {edits}, -1)"
    if not changed:
        return saved(near(letters, "", long, edits), "repeated_lines")
    cases = " ".join(f"when least(size(x), size(y)) >= {least} then {most}" for least, most in reversed(changed))
    found = saved(near(pairs, " ", f"(case {cases} else -1 end)", max(most for _, most in changed)), "repeated_lines")
    return saved(found.union(near(letters.join(found, "b", "left_anti"), "", long, edits)), "repeated_lines")


def _near_earlier(docs: DataFrame, kinds: DataFrame, edits: int, shortest: int,
                  changed: tuple[tuple[int, int], ...]) -> DataFrame:
    """Lines ``b`` that stand earlier with a few edits or a few words changed.

    Under each key, lines are compared with the earliest one first. In a large
    group of variants that settles nearly all; only the others meet all lines
    of their keys, by marks of several groupings, so that few pairs are left
    whose texts have to be compared.
    """
    # An edit takes up to three words in or out, a changed word is two.
    most = max([3 * edits, *(2 * most for _, most in changed)])
    gap = F.expr("bit_count(marks ^ others)")

    def pairs(met: DataFrame, gap: Column) -> DataFrame:
        both = met.select(F.least("first", "other").alias("a"), F.greatest("first", "other").alias("b"), gap.alias("gap"))
        return saved(both.groupBy("a", "b").agg(F.min("gap").alias("gap")), "repeated_lines")

    index = kinds.select("first", "marks", F.explode("own").alias("segment"))
    probe = (kinds.select(F.col("first").alias("other"), F.col("marks").alias("others"), F.size("own").alias("n_own"),
                          F.posexplode(F.concat("own", "further")).alias("no", "segment"))
             .select("other", "others", "segment", F.expr("no < n_own").alias("indexed")))
    heads = index.groupBy("segment").agg(F.min(F.struct("first", "marks")).alias("head"), F.count("*").alias("c"))
    hits = saved(probe.join(heads, "segment").where("c > 1 or other != head.first")
                 .select("segment", "other", "others", "indexed", "head.*", "c"), "repeated_lines")
    near_first = pairs(hits.where((F.col("first") != F.col("other")) & (gap <= most)), gap)
    found = _repeats(near_first, _texts(docs, near_first.select(F.explode(F.array("a", "b")))), edits, shortest, changed)

    shared = hits.where("c > 1").select("segment", "other", "indexed")
    texts = _texts(docs, saved(shared.select("other").distinct(), "repeated_lines"))
    words = texts.select(F.col("place").alias("other"), F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("words"))
    marks = words.select("other", *(_word_marks("words", i).alias(f"others{i}") for i in range(3)))
    settled = found.select(F.col("b").alias("other"), F.lit(True).alias("other_settled"))
    shared = saved(shared.join(marks, "other").join(settled, "other", "left"), "repeated_lines")
    index = shared.where("indexed").select(
        F.col("segment").alias("key"), F.col("other").alias("first"), F.col("other_settled").alias("settled"),
        *(F.col(f"others{i}").alias(f"marks{i}") for i in range(3)))
    gap = F.greatest(*(F.expr(f"bit_count(marks{i} ^ others{i})") for i in range(3)))
    later_open = F.expr("if(first > other, settled, other_settled) is null")
    met = index.join(shared, [F.expr("key = segment and first != other"), gap <= most, later_open])
    return found.union(_repeats(pairs(met, gap), texts, edits, shortest, changed))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST,
                          changed: tuple[tuple[int, int], ...] = ()) -> DataFrame:
    """Remove each line that stands earlier already, with at most ``edits`` edits or a few ``changed`` words.

    Lines are parted by line feeds. Earlier means a smaller ``doc_id``, or an
    earlier line of the same document. Lines of fewer than ``shortest``
    characters count as repeated only if they are equal; blank lines stay.
    ``changed`` has pairs such as ``CHANGED_WORDS``: from so many words in the
    shorter line on, so many may be changed, added or left out. All
    lines are judged on the input, so a line can go for the sake of one that
    goes itself. Returns the columns of ``docs`` with the rest of ``text``, and
    ``n_lines`` and ``n_removed``, for each row.

    A null text stays null, with no lines. A null id counts as the smallest.
    Equal rows are one document and stay alike; rows with one id but different
    texts are different documents. Columns ``n_lines`` and ``n_removed`` of
    ``docs`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    keyed = docs.select(F.struct(*kept).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_key"))
    lines = _lines(keyed.select("doc_id", "text", "text_key"))
    words = lines.withColumn("words", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)))
    own, further = _line_keys(F.col("line"), F.col("words"), edits, shortest, changed)
    keyed_lines = words.select("key", "place", _word_marks("words").alias("marks"), own.alias("own"),
                               further.alias("further"))
    kinds = saved(keyed_lines.groupBy("key").agg(
        F.min("place").alias("first"), F.count("*").alias("n"),
        *(F.first(c).alias(c) for c in ("marks", "own", "further"))), "repeated_lines")
    similar = _near_earlier(keyed, kinds, edits, shortest, changed).distinct().withColumnRenamed("b", "first")
    repeated = kinds.join(similar.withColumn("near", F.lit(True)), "first", "left").where("n > 1 or near")
    gone = (lines.select("key", "place").join(repeated.select("key", "first", "near"), "key")
            .where(F.col("near").isNotNull() | (F.col("place") != F.col("first")))
            .groupBy("place.doc_id", "place.text_key").agg(F.collect_set("place.no").alias("gone")))
    gone = saved(gone.withColumnsRenamed({"doc_id": "id", "text_key": "id_key"}), "repeated_lines")
    rest = F.filter(F.split("text", "\n"), lambda line, no: ~F.array_contains("gone", no))
    out = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("id_key")), "left")
    return out.select(
        *(F.when(F.col("gone").isNotNull(), F.array_join(rest, "\n")).otherwise(F.col("text")).alias(c)
          if c == "text" else F.col(f"row.`{c}`").alias(c) for c in kept),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"))
