"""Per-applicant feature store, laid out so that point lookups read only a few rows."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.catalog import APPLICANT_KEY
from loanloom.sources.storage import list_child_names

# Above this many keys a lookup reads most of the store anyway, so fall back to a full scan.
MAX_PUSHDOWN_KEYS = 10_000

_LAYOUT_PREFIX = "n_buckets="
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    f"parquet.bloom.filter.enabled#{APPLICANT_KEY}": True,
    f"parquet.bloom.filter.expected.ndv#{APPLICANT_KEY}": 50_000,
}


class FeatureStore:
    """A Parquet table hash-partitioned (CRC32) and sorted by the applicant key."""

    def __init__(self, spark: SparkSession, path: str):
        layout_dirs = [
            name
            for name in list_child_names(spark, path)
            if name.startswith(_LAYOUT_PREFIX)
        ]
        if not layout_dirs:
            raise FileNotFoundError(f"there is no feature store at {path}")
        self.n_buckets = int(layout_dirs[0].removeprefix(_LAYOUT_PREFIX))
        self._buckets = spark.read.parquet(f"{path}/{layout_dirs[0]}")

    @classmethod
    def write(
        cls, features: DataFrame, path: str, n_buckets: int | None = None
    ) -> FeatureStore:
        """Overwrite the store at `path`. Defaults to one bucket per shuffle partition."""
        spark = features.sparkSession
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_expr = f"int(crc32(string({APPLICANT_KEY})) % {n_buckets}) AS bucket"
        bucketed = features.selectExpr("*", f"{n_buckets} AS n_buckets", bucket_expr)
        sorted_features = bucketed.repartitionById(
            n_buckets, "bucket"
        ).sortWithinPartitions("n_buckets", "bucket", APPLICANT_KEY)
        writer = sorted_features.write.options(
            partitionOverwriteMode="static", **_DATA_SKIPPING_OPTIONS
        )
        writer.parquet(path, "overwrite", ["n_buckets", "bucket"])
        # Append an empty file to preserve the schema even when the input has no rows.
        features.limit(0).write.parquet(
            f"{path}/{_LAYOUT_PREFIX}{n_buckets}/bucket=0", "append"
        )
        return cls(spark, path)

    def read(self) -> DataFrame:
        return self._buckets.drop("bucket")

    def covering(self, df: DataFrame) -> DataFrame:
        """Return stored features for at least the applicants in `df`.

        Up to `MAX_PUSHDOWN_KEYS` keys are pushed down to prune buckets, row groups and pages.
        """
        distinct_keys = (
            df.select(APPLICANT_KEY).dropna().distinct().limit(MAX_PUSHDOWN_KEYS + 1)
        )
        keys = [str(key) for key in distinct_keys.toArrow()[APPLICANT_KEY].to_pylist()]
        if len(keys) > MAX_PUSHDOWN_KEYS:
            return self.read()
        if not keys:
            return self.read().limit(0)
        buckets = {str(zlib.crc32(key.encode()) % self.n_buckets) for key in keys}
        predicate = f"bucket IN ({', '.join(buckets)}) AND {APPLICANT_KEY} IN ({'L, '.join(keys)}L)"
        return self._buckets.filter(predicate).drop("bucket")
