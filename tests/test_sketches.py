"""The approximate median stays within its stated rank error."""

from pyspark.sql import functions as F

from clearstat.plans import agency_features
from clearstat.sources.parquet import Tables


def test_approximate_median_rank_error(spark, small_dir):
    approx = {r.column_name: r for r in agency_features.approx_median_imputation(spark, small_dir).collect()}
    exact = {r.column_name: r for r in agency_features.median_imputation(spark, small_dir).collect()}
    train = Tables(spark, small_dir).agency_years.filter(F.col("data_year").between(2021, 2023))
    for name, row in approx.items():
        assert row.filled_rows == exact[name].filled_rows
        values = sorted(v[0] for v in train.select(F.col(name).cast("double")).collect() if v[0] is not None)
        if not values:
            assert row.fill_value is None
            continue
        n = len(values)
        below = sum(1 for v in values if v < row.fill_value)
        upto = sum(1 for v in values if v <= row.fill_value)
        middle = (n - 1) / 2
        # some rank held by the fill value lies within 1% of the count of the middle rank
        assert below - 0.01 * n <= middle + 1 and upto - 1 + 0.01 * n >= middle - 1
