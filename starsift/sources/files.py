"""Path utilities built on the Hadoop FileSystem API, supporting both HDFS and object stores."""

import json
from contextlib import closing
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.rename(hadoop_path, resolve(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's direct children; return an empty list if it is missing."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def find_single_path(spark: SparkSession, folder: str, *patterns: str) -> str:
    """Return the path of the only directory entry that matches any of the glob patterns."""
    names = [
        n for n in children(spark, folder) if any(fnmatchcase(n, p) for p in patterns)
    ]
    if len(names) != 1:
        raise FileNotFoundError(
            f"Expected one of {' or '.join(patterns)} in {folder}: {names}"
        )
    return f"{folder}/{names[0]}"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet in a file, directory or glob from the magic bytes of its first data file."""
    file_system, hadoop_path = resolve(spark, path)
    matches = file_system.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"No input at {path}")
    data_file = _find_first_data_file(file_system, matches)
    if data_file is None:
        return False
    with closing(file_system.open(data_file)) as stream:
        return bytes(stream.readNBytes(len(PARQUET_MAGIC))) == PARQUET_MAGIC


def _find_first_data_file(file_system, statuses):
    for status in statuses:
        if status.isFile():
            return status.getPath()
        visible_children = (
            child
            for child in file_system.listStatus(status.getPath())
            if not child.getPath().getName().startswith(("_", "."))
        )
        if (
            data_file := _find_first_data_file(file_system, visible_children)
        ) is not None:
            return data_file
    return None


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file; return an empty string if it is missing."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without starting a Spark job."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def record_or_validate_settings(
    spark: SparkSession, folder: str, settings: dict
) -> None:
    """Record the settings that stored state was built with, and refuse to resume with others."""
    path = f"{folder}/settings.json"
    requested_json = json.dumps(settings, sort_keys=True)
    stored_json = read_text_file(spark, path)
    if not stored_json:
        write_text_file(spark, path, requested_json)
    elif stored_json != requested_json:
        raise ValueError(
            f"The state in {folder} was built with {stored_json}, not with {requested_json}"
        )


def validate_output_path(spark: SparkSession, output: str, *input_paths: str) -> None:
    """Raise if the output path equals or contains an input path, which writing would overwrite."""
    output_prefix = resolve(spark, output)[1].toString().rstrip("/") + "/"
    for path in input_paths:
        if (resolve(spark, path)[1].toString() + "/").startswith(output_prefix):
            raise ValueError(f"Writing to {output} would replace {path}")
