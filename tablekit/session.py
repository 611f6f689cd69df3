"""Session helpers: where durable intermediate data goes.

Every job takes the caller's SparkSession and never changes its settings, with one
exception: a reliable checkpoint folder must exist before lineage can be cut. The folder
named by ``spark.checkpoint.dir`` is used when the cluster sets it; only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only when none exists."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage "
        "so iterative jobs can cut lineage and survive executor loss"
    )


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path beside the checkpoint folder for job outputs and staging.

    The path is only reserved by name; Spark's writers create it on first write.
    """
    root = checkpoint_root(spark).rstrip("/")
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return f"{parent}/tablekit-work/{label}-{uuid.uuid4().hex[:12]}"


def application_dir(spark: SparkSession, label: str) -> str:
    """The folder of this name beside the checkpoint folder, the same throughout one Spark application."""
    beside = work_dir(spark, label).rsplit("/", 1)[0]
    return f"{beside}/{spark.sparkContext.applicationId}/{label}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when it lives elsewhere."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see either its old text or its new text, never a part."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    stream = target.getFileSystem(conf).create(draft)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.valueOf("OVERWRITE")
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, how)
