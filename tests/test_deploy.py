import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys
sys.path.insert(0, {ROOT!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
from cardflow.operators.sketches import heavy_hitters
df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 5, "account_id long")
rows = heavy_hitters(df, "account_id", share=0.5, error=0.01).collect()
print("OK", sorted(tuple(r) for r in rows))
"""


def test_python_worker_code_needs_no_installed_package():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory(prefix="run-") as elsewhere:
        done = subprocess.run(
            [sys.executable, "-c", SCRIPT], cwd=elsewhere, env=env, capture_output=True, text=True, timeout=600
        )
    assert "OK [(1, 50)]" in done.stdout, done.stderr[-2000:]
