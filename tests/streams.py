"""Test helper: land a table as ordered Parquet files that a file stream
reads one per micro-batch."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F


def land_in_files(df, order_col: str, n_files: int, folder: str, start_index: int = 0) -> str:
    """Split ``df`` into ``n_files`` consecutive ranges of ``order_col`` and write
    each as one Parquet file in ``folder`` with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    step = (hi - lo) // n_files + 1
    base_time = 1_700_000_000 + start_index * 100
    for i in range(n_files):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        staging = os.path.join(folder, f"_staging_{start_index + i}")
        part.coalesce(1).write.mode("overwrite").parquet(staging)
        src = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
        dst = os.path.join(folder, f"chunk-{start_index + i:05d}.parquet")
        shutil.move(src, dst)
        os.utime(dst, (base_time + i, base_time + i))
        shutil.rmtree(staging)
    return folder
