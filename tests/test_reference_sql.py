"""Each library query against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from oracle import check, duck
from tessera.plans import  listening, listening_sql

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    import os

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_top_artists_in_order(spark, folder, con):
    check(listening.top_artists(spark, folder), con, listening_sql.TOP_ARTISTS_SQL, ordered=True)


def test_same_result_after_repartitioning(spark, folder, con):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        check(listening.popularity_scores(spark, folder), con, listening_sql.POPULARITY_SCORES_SQL)
        check(listening.split_plays(spark, folder), con, listening_sql.SPLIT_PLAYS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
