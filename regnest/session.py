"""Where jobs read their inputs and keep their own durable state.

Inputs are Parquet tables named ``<name>.parquet`` under a folder the caller
passes.  Durable state (written extracts, checkpoints of iterative jobs,
streaming checkpoints) lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh scratch folder, so tests and laptops work without configuration; a
cluster without the setting is refused rather than writing to a machine-local
disk that executors cannot share.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

OUTPUT_DIR_CONF = "regnest.output.dir"
LOCAL_ROOT_CONF = "regnest.local.root"
PAGE_PARTITIONS_CONF = "regnest.page.partitions"
COMPANY_BUCKETS_CONF = "regnest.company.buckets"


def table_path(base_dir: str, name: str) -> str:
    """Path of the input table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (a scratch folder in local mode only).

    Checkpoints of iterative jobs are enabled there as a side effect.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running regnest jobs")
        root = tempfile.mkdtemp(prefix="regnest-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder for written extracts: ``regnest.output.dir``, else ``regnest-output`` in the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return checkpoint_root(spark).rstrip("/") + "/regnest-output"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path in the shared folder for one run's intermediate tables."""
    return checkpoint_root(spark).rstrip("/") + f"/scratch/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, computes the plan only
    once, and leaves a columnar table that later reads can prune.  Returns the
    new DataFrame and the folder, which the caller may ``discard`` once no
    later plan reads it.
    """
    table, path, _ = materialize_measured(df, purpose)
    return table, path


def materialize_measured(df: DataFrame, purpose: str, **metrics: Column) -> tuple[DataFrame, str, dict]:
    """``materialize`` that also returns aggregate ``metrics`` observed during the same write job."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    observed = None
    if metrics:
        observed = Observation(f"{purpose}_{uuid.uuid4().hex[:8]}")
        df = df.observe(observed, *[m.alias(n) for n, m in metrics.items()])
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path, (dict(observed.get) if observed else {})


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``materialize`` made in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def settled(df: DataFrame, *paths: str) -> DataFrame:
    """``df`` computed now and kept as a reliable checkpoint, so that the tables under ``paths`` can go.

    ``paths`` are folders that ``materialize`` made in this run.  Spark deletes the
    checkpoint once no plan uses it, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint()
    for path in paths:
        discard(df.sparkSession, path)
    return kept


def extract_root(spark: SparkSession, base_dir: str) -> str:
    """Output folder for extracts of one input folder.

    Outputs of different inputs, or of different versions of this package,
    never mix (a resumed run only trusts tables built from the same input by
    the same code), while reruns find and replace their earlier output.
    """
    from regnest import __version__

    name = os.path.basename(base_dir.rstrip("/")) or "input"
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark).rstrip('/')}/{name}-{digest}-v{__version__}"
