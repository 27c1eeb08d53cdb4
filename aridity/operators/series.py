"""Run a per-series NumPy function over ordered series, distributed by series key.

Recursions such as the soil water account or the Palmer spell tracker are sequential in
time but independent across series. Each call holds one series, so its memory grows with the
length of the record and never with the number of series; input that is already partitioned by
the series keys is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def apply_series(df: DataFrame, keys: list[str], order: str,
                 fn: Callable[[pd.DataFrame], Mapping[str, np.ndarray]],
                 inputs: list[str], output_ddl: str,
                 passthrough: list[str] | None = None) -> DataFrame:
    """Apply ``fn`` to each series (rows of one key, sorted by ``order``).

    ``fn`` receives the series' ``inputs`` as a pandas frame and returns a mapping of
    output name → array of the same length; ``output_ddl`` declares the outputs (e.g.
    ``"z double, flag int"``). Output rows are the input keys and ``order``, the
    ``passthrough`` input columns unchanged, and the outputs.
    """
    kept = [*keys, order, *(passthrough or [])]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([*(f"{c} {types[c]}" for c in kept), output_ddl])
    out_names = [part.strip().split()[0] for part in output_ddl.split(",")]

    def run(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values(order, kind="stable").reset_index(drop=True)
        result = fn(one[inputs])
        return one[kept].assign(**{name: np.asarray(result[name]) for name in out_names})

    return df.select(*dict.fromkeys(kept + inputs)).groupBy(*keys).applyInPandas(run, schema)
