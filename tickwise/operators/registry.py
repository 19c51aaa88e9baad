"""A folder-backed model registry: saved models, registered versions, stage
changes and training runs, layered over the stored registry tables.

Layout under the registry root:

- ``model_trees/``       the fitted trees (schema of ``model_trees``)
- ``versions/``          appended version rows (schema of ``model_versions``)
- ``stage_changes/``     appended stage requests (schema of ``stage_changes``)
- ``runs/``              appended training-run rows
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise import schemas
from tickwise.operators.training import TreeModel


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Registry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def load_model(self, version: int, base: DataFrame) -> TreeModel | None:
        """The trees of ``version``, saved here or in the table ``base``; None without any."""
        saved = self._table("model_trees", schemas.MODEL_TREES)
        trees = base if saved is None else base.unionByName(saved)
        rows = trees.where(F.col("version") == version).orderBy("tree_no").select("nodes").collect()
        return TreeModel([[n.asDict() for n in r.nodes] for r in rows]) if rows else None

    def save_model(self, version: int, model: TreeModel) -> None:
        rows = [(version * 100_000 + i, version, i, nodes) for i, nodes in enumerate(model.trees)]
        self.spark.createDataFrame(rows, schemas.MODEL_TREES).coalesce(1).write.mode("append").parquet(
            f"{self.root}/model_trees")

    def _table(self, name: str, schema) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not _exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def versions(self, base: DataFrame) -> DataFrame:
        extra = self._table("versions", schemas.MODEL_VERSIONS)
        return base if extra is None else base.unionByName(extra)

    def stage_changes(self, base: DataFrame) -> DataFrame:
        extra = self._table("stage_changes", schemas.STAGE_CHANGES)
        return base if extra is None else base.unionByName(extra)

    def register_version(self, row: dict) -> None:
        self.spark.createDataFrame([row], schemas.MODEL_VERSIONS).write.mode("append").parquet(
            f"{self.root}/versions")

    def request_stage(self, base_changes: DataFrame, version: int, stage: str, at: datetime) -> None:
        """Append a stage request after every known change."""
        last = self.stage_changes(base_changes).agg(F.max("change_id")).first()[0] or 0
        self.spark.createDataFrame([(int(last) + 1, int(version), stage, at)], schemas.STAGE_CHANGES) \
            .write.mode("append").parquet(f"{self.root}/stage_changes")

    def append_run(self, run: DataFrame) -> None:
        run.write.mode("append").parquet(f"{self.root}/runs")
