"""DuckDB SQL for the exact nearest-neighbour queries. Compares all pairs, so it is only suitable for small tables."""

from tabrisk.queries.common_sql import APPLICANTS, render_per_column
from tabrisk.queries.sampling import LOAN_FEATURES

_SQUARED_DISTANCE = render_per_column(
    "pow(coalesce(own.{c}, 0)::DOUBLE - coalesce(other.{c}, 0), 2)",
    LOAN_FEATURES,
    " + ",
)


def _nearest_neighbors_sql(points_sql: str, k: int) -> str:
    return f"""
        WITH points AS ({points_sql})
        SELECT own.sk_id_curr, row_number() OVER nearest_first::INT AS neighbor_no, other.sk_id_curr AS neighbor_id,
               sqrt({_SQUARED_DISTANCE}) AS distance, own.target = other.target AS agrees
        FROM points AS own JOIN points AS other ON own.sk_id_curr <> other.sk_id_curr
        WINDOW nearest_first AS (PARTITION BY own.sk_id_curr ORDER BY sqrt({_SQUARED_DISTANCE}), other.sk_id_curr)
        QUALIFY neighbor_no <= {k}
    """


NEAREST_DEFAULTERS = f"SELECT * EXCLUDE (agrees) FROM ({_nearest_neighbors_sql(f'FROM {APPLICANTS} WHERE target = 1', 5)})"

ENN_FLAGS = f"""
    SELECT sk_id_curr, target, (count(*) FILTER (agrees))::INT AS n_agreeing, coalesce(bool_and(agrees), true) AS kept
    FROM {APPLICANTS} LEFT JOIN ({_nearest_neighbors_sql(f"FROM {APPLICANTS}", 3)}) USING (sk_id_curr)
    GROUP BY sk_id_curr, target
"""
