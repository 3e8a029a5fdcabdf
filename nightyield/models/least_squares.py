"""Distributed least-squares fitting of one model per group, including groups too large for a single task.

A fit needs only the cross products of its columns. Tasks compute partial cross products, Spark sums them per
group, and each small linear system is then solved on the executor that holds its sum.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf


def fit_groups(
    rows: DataFrame,
    key: str,
    cross_products: Callable[[pd.DataFrame], np.ndarray],
    solve: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return a ``solution`` array for each value of the string column ``key``, including null.

    Args:
        cross_products: computes a square matrix from a batch of one group's rows. Must be additive across batches.
        solve: computes the solution from a group's summed matrix.
    """

    def compute_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group_pdf in batch.groupby(key, dropna=False):
                yield pd.DataFrame(
                    {
                        key: [group_pdf[key].iloc[0]],
                        "products": [cross_products(group_pdf).ravel()],
                    }
                )

    @pandas_udf("array<double>")
    def solve_udf(sums: pd.Series) -> pd.Series:
        return sums.map(lambda flat: solve(flat.reshape(round(len(flat) ** 0.5), -1)))

    partials_df = rows.mapInPandas(
        compute_partials, f"{key} string, products array<double>"
    )
    totals_df = partials_df.groupBy(key).agg(
        Summarizer.sum(array_to_vector("products")).alias("products")
    )
    return totals_df.select(
        key, solve_udf(vector_to_array("products")).alias("solution")
    )
