"""The package imports without a Spark session and stands on its own."""

import importlib
import pathlib
import pkgutil
import subprocess
import sys

import tripflow


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(tripflow.__path__, "tripflow.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names) + \
        "import pyspark\nassert pyspark.SparkContext._active_spark_context is None\n"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True,
                          cwd=str(pathlib.Path(tripflow.__file__).parent.parent))
    assert done.returncode == 0, done.stderr[-2000:]
    assert len(names) > 20


def test_command_line_help():
    module = importlib.import_module("tripflow.__main__")
    assert "build-warehouse" in module.parser().format_help()
