"""Relational, access-log and embedding jobs against independent SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck_rows
from tidewater.plans import embeddings, relational, weblogs

CASES = [
    (relational.ranked_supplier_totals, relational.RANKED_SUPPLIER_TOTALS_SQL),
    (relational.top_orders_per_customer, relational.TOP_ORDERS_PER_CUSTOMER_SQL),
    (relational.order_part_lists, relational.ORDER_PART_LISTS_SQL),
    (relational.user_event_sequence, relational.USER_EVENT_SEQUENCE_SQL),
    (relational.event_distinct_users, relational.EVENT_DISTINCT_USERS_SQL),
    (relational.price_quantity_fit, relational.PRICE_QUANTITY_FIT_SQL),
    (relational.order_folds, relational.ORDER_FOLDS_SQL),
    (relational.sparse_feature_remap, relational.SPARSE_FEATURE_REMAP_SQL),
    (relational.merged_user_features, relational.MERGED_USER_FEATURES_SQL),
    (weblogs.access_log_parse, weblogs.ACCESS_LOG_PARSE_SQL),
    (weblogs.access_status_counts, weblogs.ACCESS_STATUS_COUNTS_SQL),
    (weblogs.access_broken_uris, weblogs.ACCESS_BROKEN_URIS_SQL),
    (weblogs.access_top_uris, weblogs.ACCESS_TOP_URIS_SQL),
    (embeddings.embedding_assign_clusters, embeddings.EMBEDDING_ASSIGN_CLUSTERS_SQL),
    (embeddings.embedding_cluster_cost, embeddings.EMBEDDING_CLUSTER_COST_SQL),
    (embeddings.embedding_cluster_label_counts, embeddings.EMBEDDING_CLUSTER_LABEL_COUNTS_SQL),
    (embeddings.embedding_cluster_entropy, embeddings.EMBEDDING_CLUSTER_ENTROPY_SQL),
    (embeddings.embedding_cluster_anomalies, embeddings.EMBEDDING_CLUSTER_ANOMALIES_SQL),
    (embeddings.embedding_cluster_exemplars, embeddings.EMBEDDING_CLUSTER_EXEMPLARS_SQL),
    (embeddings.embedding_vector_stats, embeddings.EMBEDDING_VECTOR_STATS_SQL),
    (embeddings.embedding_chance_accuracy, embeddings.EMBEDDING_CHANCE_ACCURACY_SQL),
    (embeddings.similar_vectors, embeddings.SIMILAR_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_users_close_to_exact(spark, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["event_type"]: (r["users_estimate"], r["rows"])
           for r in relational.event_approx_distinct_users(spark, base).collect()}
    _, exact = duck_rows("SELECT event_type, count(DISTINCT user_id), count(*) FROM events "
                         "GROUP BY 1", base)
    for event_type, users, rows in exact:
        est, got_rows = got[event_type]
        assert got_rows == rows
        assert (est == users) if users <= 10 else abs(est - users) <= 0.15 * users
