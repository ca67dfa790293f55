"""Every module imports in a fresh process before any Spark session exists."""

from __future__ import annotations

import os
import subprocess
import sys

CODE = """
import importlib, pkgutil
import helioguard
names = [m.name for m in pkgutil.walk_packages(helioguard.__path__, "helioguard.")]
for name in names:
    importlib.import_module(name)
from pyspark.sql import SparkSession
assert SparkSession.getActiveSession() is None
print(len(names))
"""


def test_modules_import_without_a_session():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-c", CODE], cwd=root, capture_output=True, text=True, timeout=300, check=False
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.strip().splitlines()[-1]) > 20
