"""Every module imports before any Spark session exists (nothing builds columns at import)."""

import subprocess
import sys


def test_every_module_imports_without_a_session():
    code = (
        "import importlib, pkgutil, tripflow\n"
        "for m in pkgutil.walk_packages(tripflow.__path__, 'tripflow.'):\n"
        "    importlib.import_module(m.name)\n"
        "from pyspark import SparkContext\n"
        "assert SparkContext._active_spark_context is None\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
