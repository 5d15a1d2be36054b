"""Parameter sweeps over a single DataFrame."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_scenarios(
    df: DataFrame, scenarios: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row of named global aggregates per scenario, even if ``df`` is empty.

    All scenarios are computed in a single pass, without replicating the input rows.
    """
    structs = [
        F.struct(*[value.alias(name) for name, value in scenario.items()])
        for scenario in scenarios
    ]
    return df.agg(F.array(*structs).alias("outcomes")).select(F.inline("outcomes"))
