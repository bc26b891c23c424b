"""Test fuzzy name matching against brute-force pairwise comparison."""

from starmart.quality import queries
from tests.brute_force import find_connected_components, edit_distance
from tests.compare import assert_same_rows, to_comparable_rows, run_sql


def distance(left, right):
    return edit_distance(left.strip(" ").upper(), right.strip(" ").upper())


def test_unlisted_channel_matches(spark, data_dir):
    listed_channels = [
        name
        for (name,) in to_comparable_rows(
            run_sql(data_dir, "SELECT trade_chnl_desc FROM dim_channel")
        )
    ]
    unlisted_sql = "SELECT channel, count(*), sum(amount) FROM labelled_sales WHERE NOT listed GROUP BY 1"
    expected = []
    for row in to_comparable_rows(run_sql(data_dir, unlisted_sql)):
        candidates = [
            (n_edits, name)
            for name in listed_channels
            if (n_edits := distance(row[0], name)) <= 2
        ]
        expected.append((*row, *reversed(min(candidates, default=(None, None)))))
    assert_same_rows(queries.unlisted_channel_matches(spark, data_dir), expected)


def test_distributor_name_clusters(spark, data_dir):
    query = "SELECT distributor, count(*) FROM clean_sales WHERE distributor <> 'UNKNOWN' GROUP BY 1"
    counts = dict(to_comparable_rows(run_sql(data_dir, query)))
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in find_connected_components(
            counts, lambda a, b: distance(a, b) <= 1
        ).items()
    ]
    assert_same_rows(queries.distributor_name_clusters(spark, data_dir), expected)
