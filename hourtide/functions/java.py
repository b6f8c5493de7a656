"""Java UDFs for inner loops that are too slow in NumPy.

The source is compiled on first use by Janino, the compiler bundled with Spark, so no JDK or build
step is needed. Spark distributes the resulting JAR to its executors.
"""

from __future__ import annotations

import tempfile
import threading
import zipfile
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

PACKAGE = "hourtide"

_registration_lock = threading.Lock()


@cache
def _compile_source(context: SparkContext, source: Path) -> tuple[JavaObject, Path]:
    """Compile ``source`` and return its class loader and the path to a JAR of its classes."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source.read_text(encoding="utf-8"))
    jar_path = (
        Path(tempfile.mkdtemp(prefix=f"{PACKAGE}-")) / f"{PACKAGE}-{source.stem}.jar"
    )
    with zipfile.ZipFile(jar_path, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    return compiler.getClassLoader(), jar_path


@cache
def _distribute_classes(context: SparkContext, source: Path) -> JavaObject:
    """Distribute the classes in ``source`` to the executors for RDD jobs and return their class loader."""
    loader, jar_path = _compile_source(context, source)
    context._jsc.addJar(jar_path.as_uri())
    return loader


def call_java(
    spark: SparkSession, source: Path, name: str, return_type: str, *args: Column | str
) -> Column:
    """Call the Java UDF ``name``, nested in the top-level class of ``source``. ``return_type`` is a DDL string."""
    udf_name = f"{PACKAGE}_{source.stem}_{name}".lower()
    with _registration_lock:
        if not spark.catalog.functionExists(udf_name):
            loader, jar_path = _compile_source(spark.sparkContext, source)
            spark.sql(f"ADD JAR '{jar_path.as_uri()}'")
            java_udf = loader.loadClass(f"{PACKAGE}.{source.stem}${name}").newInstance()
            # ``registerJavaFunction`` requires generic signatures, which Janino does not emit.
            java_return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_type
            )
            spark._jsparkSession.udf().register(udf_name, java_udf, java_return_type)
    return call_function(udf_name, *args)


def java_instance(spark: SparkSession, source: Path) -> JavaObject:
    """Instantiate the class that ``source`` is named after. Its Spark jobs can use its nested classes."""
    with _registration_lock:
        loader = _distribute_classes(spark.sparkContext, source)
    return loader.loadClass(f"{PACKAGE}.{source.stem}").newInstance()
