"""Queries against their reference SQL, run by DuckDB over the same captured line tables."""

import datetime
import os

import duckdb
import pytest

from qadump.analytics import links, votes
from qadump.plans import checks, runs
from qadump.schemas import DUMP_TABLES

CASES = [
    (votes.votes_by_type, votes.VOTES_BY_TYPE_SQL),
    (votes.votes_per_post_by_type, votes.VOTES_PER_POST_SQL),
    (votes.bounty_totals_per_post, votes.BOUNTY_TOTALS_SQL),
    (votes.monthly_vote_counts, votes.MONTHLY_VOTES_SQL),
    (votes.deduplicate_votes, votes.DISTINCT_VOTES_SQL),
    (votes.approx_top_voted_posts, votes.TOP_VOTED_POSTS_SQL),
    (links.most_linked_posts, links.MOST_LINKED_SQL),
    (links.post_link_components, links.COMPONENTS_SQL),
    (checks.row_lines, checks.ROW_LINES_SQL),
    (checks.declared_vote_attributes, checks.DECLARED_VOTE_ATTRIBUTES_SQL),
    (runs.load_votes, runs.LOADED_VOTES_SQL),
    (runs.load_post_links, runs.LOADED_POST_LINKS_SQL),
]


def _norm(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def duck(folder, sql):
    con = duckdb.connect()
    for t in DUMP_TABLES:
        con.execute(f"CREATE VIEW {t.line_table} AS SELECT * FROM read_parquet('{folder}/{t.line_table}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = os.path.join(data_dir, scale)
    got = [tuple(_norm(v) for v in r) for r in query(spark, folder).collect()]
    expected = duck(folder, sql)
    assert len(got) == len(expected)
    assert sorted(got, key=_key) == sorted(expected, key=_key)
