"""Stage replay, production pick and the promotion gate on made-up registries."""

from datetime import datetime, timedelta

import pytest

from tickwise.operators import lifecycle

T0 = datetime(2026, 2, 1)


def registry(spark, aucs, changes):
    versions = spark.createDataFrame(
        [(v, f"{v:032x}", 1770000000000 + v, "READY", auc, 0.5, 100) for v, auc in aucs],
        "version long, run_id string, creation_timestamp long, status string, roc_auc double, accuracy double, "
        "n_samples long")
    ch = spark.createDataFrame([(i + 1, v, s, T0 + timedelta(minutes=i)) for i, (v, s) in enumerate(changes)],
                               "change_id long, version long, stage string, changed_at timestamp")
    return versions, ch


def test_replay(spark):
    versions, ch = registry(spark, [(1, 0.6), (2, 0.7), (3, 0.65)], [
        (1, "staging"), (1, "PRODUCTION"), (2, "production"), (3, "Archived "), (9, "Production"),
        (3, "prod"), (3, "Staging"), (2, "")])
    st = {r.version: r for r in lifecycle.replay_stages(ch, versions).collect()}
    assert st[1].stage == "Archived" and st[1].since == T0 + timedelta(minutes=2)
    assert st[2].stage == "Production" and st[2].accepted == 1
    assert st[3].stage == "Staging" and st[3].accepted == 1
    rejected = lifecycle.classify_changes(ch, versions).where("not accepted").count()
    assert rejected == 4


def test_production_listing_and_validation(spark):
    versions, ch = registry(spark, [(1, 0.6), (2, 0.7)], [(1, "Production")])
    listing = lifecycle.production_listing(versions, lifecycle.replay_stages(ch, versions))
    assert [r.version for r in listing.collect()] == [2, 1]
    assert lifecycle.validate_serving(listing) == 1
    versions, ch = registry(spark, [(1, 0.6)], [(1, "Staging")])
    with pytest.raises(lifecycle.NoProductionModel):
        lifecycle.validate_serving(lifecycle.production_listing(versions, lifecycle.replay_stages(ch, versions)))


@pytest.mark.parametrize("challenger,champion,decision", [(0.70, 0.70, "Production"), (0.69, 0.70, "Staging"),
                                                           (0.69, None, "Production")])
def test_gate(spark, challenger, champion, decision):
    aucs = [(1, champion if champion is not None else 0.9), (2, challenger)]
    changes = [(1, "Production")] if champion is not None else [(1, "Staging")]
    versions, ch = registry(spark, aucs, changes)
    r = lifecycle.promotion_decision(versions, lifecycle.replay_stages(ch, versions)).first()
    assert r.decision == decision and r.challenger_version == 2
    assert r.champion_version == (1 if champion is not None else None)


def test_replay_matches_a_sequential_model(spark, sf01):
    """Apply the stored stage requests one by one, as the registry would."""

    versions = spark.read.parquet(f"{sf01}/model_versions.parquet")
    changes = spark.read.parquet(f"{sf01}/stage_changes.parquet")
    known = {r.version for r in versions.collect()}
    stage = {v: "None" for v in known}
    since = {v: None for v in known}
    accepted = {v: 0 for v in known}
    for r in sorted(changes.collect(), key=lambda r: r.change_id):
        s = r.stage[:1].upper() + r.stage[1:].lower() if r.stage else r.stage
        if s not in ("Production", "Staging", "Archived", "None") or r.version not in known:
            continue
        if s == "Production":
            for v in known:
                if v != r.version and stage[v] == "Production":
                    stage[v], since[v] = "Archived", r.changed_at
        stage[r.version], since[r.version] = s, r.changed_at
        accepted[r.version] += 1
    got = {r.version: r for r in lifecycle.replay_stages(changes, versions).collect()}
    for v in known:
        assert (got[v].stage, got[v].since, got[v].accepted) == (stage[v], since[v], accepted[v]), v

