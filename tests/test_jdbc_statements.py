"""The generated merge statements of the JDBC load."""

from cinelake.plans import gold
from cinelake.sinks.jdbc import merge_statement


def test_postgresql_upsert_overwrites_non_key_columns():
    sql = merge_statement("postgresql", "fact_rating", "fact_rating_staging", gold.RATINGS)
    assert sql.startswith("INSERT INTO fact_rating (user_id, movie_id, rating, timestamp) SELECT")
    assert "ON CONFLICT (user_id, movie_id) DO UPDATE SET rating = EXCLUDED.rating, timestamp = EXCLUDED.timestamp" in sql


def test_all_key_table_keeps_existing_rows():
    assert merge_statement("postgresql", "b", "s", gold.MOVIE_GENRES).endswith("ON CONFLICT (movie_id, genre_id) DO NOTHING")
    ansi = merge_statement("ansi", "b", "s", gold.MOVIE_GENRES)
    assert "WHEN MATCHED" not in ansi and "WHEN NOT MATCHED THEN INSERT (movie_id, genre_id)" in ansi
