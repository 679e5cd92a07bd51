"""Builds the image codec jar from the Java sources that ship with the package."""

from __future__ import annotations

import hashlib
import os
import subprocess
from pathlib import Path

import pyspark
from pyspark.sql import SparkSession

from pixelferry.session import get_shared_folder
from pixelferry.storage import Folder

# Config key for the path to a prebuilt jar, for machines that have a Java runtime but no compiler.
JAR_CONFIG_KEY = "spark.pixelferry.codecJar"

_JAVA_SOURCE_DIR = Path(__file__).with_name("java")
_BUILDER_SOURCE = _JAVA_SOURCE_DIR / "BuildJar.java"
_FAST_STARTUP_JVM_FLAGS = ("-XX:TieredStopAtLevel=1", "-Xlog:disable")


def _list_java_sources() -> list[Path]:
    return sorted(
        path for path in _JAVA_SOURCE_DIR.glob("*.java") if path != _BUILDER_SOURCE
    )


def build_jar() -> bytes:
    """Compile the codec against the installed Spark. Requires JDK 17 or later."""
    java_home = os.environ.get("JAVA_HOME")
    java = Path(java_home, "bin", "java") if java_home else "java"
    spark_home = Path(os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent)
    classpath = [
        str(jar)
        for pattern in ("spark-sql-api_*", "spark-tags_*", "scala-library-*")
        for jar in (spark_home / "jars").glob(pattern)
    ]
    command = [
        java,
        *_FAST_STARTUP_JVM_FLAGS,
        "-cp",
        os.pathsep.join(classpath),
        _BUILDER_SOURCE,
        *_list_java_sources(),
    ]
    result = subprocess.run(command, capture_output=True, check=False)
    if result.returncode:
        raise RuntimeError(
            f"could not compile the image codec; install a JDK or set {JAR_CONFIG_KEY}:\n"
            + result.stderr.decode(errors="replace")
        )
    return result.stdout


def locate_jar(spark: SparkSession) -> str:
    """Return the path that executors load the jar from.

    Unless a prebuilt jar is configured, it is built once per source version and cached in the
    shared folder.
    """
    prebuilt_jar = spark.conf.get(JAR_CONFIG_KEY, None)
    if prebuilt_jar:
        return prebuilt_jar
    source_hash = hashlib.sha256(
        b"".join(path.read_bytes() for path in _list_java_sources())
    ).hexdigest()
    jar_name = f"pixelferry-codec-{source_hash[:16]}.jar"
    location = get_shared_folder(spark)
    if " " in location or "%" in location:
        raise RuntimeError(
            f"Spark cannot load a jar from {location!r}; set {JAR_CONFIG_KEY}"
        )
    folder = Folder(location)
    if not folder.exists(jar_name):
        folder.write(jar_name, build_jar())
    return f"{location}/{jar_name}"
