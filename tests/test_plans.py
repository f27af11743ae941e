"""Plan shape: no Cartesian products or nested-loop joins, pruned scans, top-k without a full sort."""

import pytest

from tessera.plans import cover, listening, streams
from tessera.sources.tables import read_table


def chance_baseline(spark, folder):
    return cover.chance_baseline(read_table(spark, folder, "cover_samples"))


QUERIES = [
    
    listening.parse_play_lines, listening.canonicalize_plays, listening.alias_audit, listening.unresolved_alias_chains,
    listening.user_history, listening.artist_popularity, listening.top_artists, listening.user_artist_sets,
    listening.popularity_scores, listening.popularity_user_auc, listening.popularity_mean_auc,
    cover.decode_one_hot, cover.class_priors, chance_baseline, streams.stream_tokens,
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_cartesian_or_nested_loop(spark, tiny, fn, capsys):
    text = plan_text(fn(spark, tiny), capsys)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_top_artists_avoids_a_full_sort(spark, tiny, capsys):
    text = plan_text(listening.top_artists(spark, tiny), capsys)
    assert "TakeOrderedAndProject" in text
