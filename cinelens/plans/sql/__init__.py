"""SQL statements of what queries return, where plain SQL can state it.

Each ``<query>.sql`` file beside this module computes what the query of
the same name returns, over the catalogue's tables registered as views
under their table names (DuckDB dialect). Tests compare the Spark
queries with them.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL statement of query ``name``'s result."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# Single-chart queries: the bars of one chart of ``chart_series``.
CHART_QUERIES = {
    "chart_language_rating": "1_1",
    "chart_language_count": "1_2",
    "chart_decades": "2",
    "chart_genre_count": "3_1",
    "chart_genre_popularity": "3_2",
    "chart_budget_by_languages": "4_1",
    "chart_countries": "5",
    "chart_rating_popularity": "6",
    "chart_rating_payback": "7",
}


def sql_statements() -> dict[str, str]:
    """Every query that has a SQL statement, by name."""
    folder = resources.files(__package__)
    sql = {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    charts = sql["chart_series"]
    for name, chart in CHART_QUERIES.items():
        sql[name] = f"SELECT * FROM ({charts}) AS bars WHERE chart = '{chart}' ORDER BY series, position"
    # The analysis job writes exactly the chart series.
    sql["analyse_films"] = charts
    return sql
