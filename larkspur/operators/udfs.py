"""User functions as steps: scalar (one or several outputs), flat-map and grouped folds.

All run as Arrow-batched pandas functions. A fold is given as (zero, step, merge, finish): each
task sorts its rows by key and folds them key by key into partial states, the partials are shuffled by key, merged and
finished. So a key holding a large share of the rows is folded in parallel, only one partial
per task and key crosses the shuffle, and a task holds one state at a time however many keys it has.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(df: DataFrame, fn: Callable[..., tuple], inputs: Sequence[str], outputs: T.StructType) -> DataFrame:
    """Append the fields of ``outputs`` computed by ``fn(*row_values)`` for every row."""
    names = [f.name for f in outputs.fields]

    @F.pandas_udf(outputs)
    def run(*cols: pd.Series) -> pd.DataFrame:
        rows = [fn(*vals) for vals in zip(*[c.tolist() for c in cols])]
        return pd.DataFrame(rows, columns=names)

    return df.withColumn("_u", run(*[F.col(c) for c in inputs])).select("*", *[F.col(f"_u.{n}").alias(n)
                                                                              for n in names]).drop("_u")


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """Turn each batch of rows into any number of rows with ``fn`` (pandas in, pandas out)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out[[f.name for f in schema.fields]]

    return df.mapInPandas(run, schema)


def fold_groups(df: DataFrame, keys: Sequence[str], zero: Callable[[], object], step: Callable[[object, dict], object],
                merge: Callable[[object, object], object], finish: Callable[[object], dict],
                schema: T.StructType) -> DataFrame:
    """Aggregate each key's rows with a user fold; ``finish`` returns the output fields by name.

    Partial states are carried between the two phases as JSON text, so ``zero``/``step``/``merge``
    must produce JSON-serialisable values.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("_state", T.StringType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for pdf in batches:
            done = []
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != key:
                    if key is not None:
                        done.append([*key, json.dumps(state)])
                    key, state = k, zero()
                state = step(state, row)
            yield pd.DataFrame(done, columns=[*keys, "_state"])
        if key is not None:
            yield pd.DataFrame([[*key, json.dumps(state)]], columns=[*keys, "_state"])

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = zero()
        for s in pdf["_state"]:
            acc = merge(acc, json.loads(s))
        out = finish(acc)
        first = pdf.iloc[0]
        return pd.DataFrame([{**{k: first[k] for k in keys}, **out}])[[f.name for f in schema.fields]]

    return df.sortWithinPartitions(*keys).mapInPandas(partials, partial_schema).groupBy(*keys).applyInPandas(combine, schema)
