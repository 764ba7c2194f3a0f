"""Acceptance criteria for queries that have no single correct result.

Each check takes a query result and its data directory. Deterministic columns are compared with
reference SQL, and the rest with a brute-force computation or held-out events. Accuracy thresholds
apply only when the sample is large enough to be meaningful. Checks that measure accuracy return
the metric.
"""

import json
import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa

from clickmill.schemas import EVENT_FIELDS, EVENT_KEY, PAYLOAD
from clickmill.specification import load_sql
from tests.support.comparison import assert_same_rows, run_sql

_HISTORY_SQL = "(FROM silver_events WHERE event_date < DATE '2019-10-25')"
_SESSIONS_SQL = f"({load_sql('session_events')})"
_PRODUCT_TRANSITIONS_SQL = f"""(
    SELECT source, target, count(*) AS weight
    FROM (
        SELECT
            lag(product_id) OVER (PARTITION BY user_id, user_session ORDER BY ts, product_id) AS source,
            product_id AS target
        FROM {_SESSIONS_SQL} WHERE event_type = 'view'
    )
    WHERE source <> target GROUP BY ALL
)"""


def _build_product_mode_sql(column: str, condition: str) -> str:
    return f"""(
        SELECT product_id, {column} AS usual FROM silver_events WHERE {condition}
        GROUP BY product_id, {column}
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, {column}) = 1
    )"""


def _query_to_pandas(data_dir: str, sql: str, result: pa.Table) -> pd.DataFrame:
    return run_sql(data_dir, sql, result=result).to_pandas()


def _assert_columns_match_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert_same_rows(result.select(expected.column_names), expected)


def _assert_no_violations(data_dir: str, sql: str, result: pa.Table) -> None:
    violations = run_sql(data_dir, sql, result=result)
    assert len(violations) == 0, violations.slice(0, 3).to_pylist()


def warehouse_star_load(result: pa.Table, data_dir: str) -> None:
    facts_sql = f"""
        SELECT
            {", ".join(EVENT_FIELDS)},
            coalesce(strftime(event_date, '%Y%m%d')::INT, 0) AS date_key,
            date_trunc('week', event_date)::DATE AS week_start,
            min(event_date) OVER (PARTITION BY user_id) AS user_first_date,
            max(event_date) OVER (PARTITION BY user_id) AS user_last_date
        FROM silver_events"""
    _assert_columns_match_sql(result, data_dir, facts_sql)
    for key, columns in (
        ("user_key", "user_id"),
        ("product_key", "product_id, category_id, category_code, brand"),
    ):
        members_sql = f"SELECT {key}, {columns}, bool_or(date_key BETWEEN 1 AND 20191024) AS early FROM result"
        members = _query_to_pandas(
            data_dir, f"{members_sql} GROUP BY ALL ORDER BY {key}", result
        )
        natural_keys = run_sql(
            data_dir, f"SELECT DISTINCT {columns} FROM silver_events"
        )
        assert list(members[key]) == list(range(1, len(natural_keys) + 1))
        assert members.early.is_monotonic_decreasing


def category_price_elasticity(result: pa.Table, data_dir: str) -> None:
    sql = """
        WITH usual AS (SELECT product_id, quantile_disc(price, 0.5) AS usual FROM silver_events GROUP BY ALL)
        SELECT
            category_l1, product_id, price,
            count(*) FILTER (event_type = 'view') AS v, count(*) FILTER (event_type = 'cart') AS c
        FROM silver_events JOIN usual USING (product_id)
        WHERE category_l1 IS NOT NULL AND price BETWEEN usual / 2 AND usual * 2
        GROUP BY category_l1, product_id, price HAVING v > 0
        WINDOW product AS (PARTITION BY category_l1, product_id)
        QUALIFY count(*) OVER product > 1 AND sum(c) OVER product > 0"""
    expected = []
    for category, group in _query_to_pandas(data_dir, sql, result).groupby(
        "category_l1"
    ):
        low = -30.0
        high = 30.0
        products = pd.factorize(group.product_id)[0]
        for _ in range(50):
            weights = group.v * group.price ** (beta := (low + high) / 2)
            fitted_carts = (
                weights
                * (np.bincount(products, group.c) / np.bincount(products, weights))[
                    products
                ]
            )
            low, high = (
                (beta, high)
                if (group.c - fitted_carts) @ np.log(group.price) > beta
                else (low, beta)
            )
        expected.append((category, products.max() + 1, group.c.sum(), beta, 0.9**beta))
    actual = sorted(tuple(row.values()) for row in result.to_pylist())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=0, atol=1e-7
    )


def area_under_curve(scores, labels) -> float:
    labels = np.asarray(labels, dtype=bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def _assert_payloads(values: list, expected: pa.Table) -> None:
    for value, event in zip(
        values, expected.select(EVENT_FIELDS).to_pylist(), strict=True
    ):
        payload = json.loads(value)
        assert list(payload) == PAYLOAD.names
        assert datetime.fromisoformat(
            payload.pop("ingested_at")
        ).utcoffset() == timedelta(0)
        assert payload == event


def ingest_stamp(result: pa.Table, data_dir: str) -> None:
    _assert_columns_match_sql(result, data_dir, load_sql("typed_events"))
    for timestamp in set(result["ingested_at"].to_pylist()):
        age = datetime.now().astimezone() - datetime.fromisoformat(timestamp)
        assert timedelta(0) <= age < timedelta(minutes=20)


def message_encode(result: pa.Table, data_dir: str) -> None:
    keys_sql = (
        "SELECT row_no, encode(coalesce(user_id, '')) AS msg_key FROM export_rows"
    )
    _assert_columns_match_sql(result, data_dir, keys_sql)
    typed_events = run_sql(data_dir, load_sql("typed_events")).sort_by("row_no")
    _assert_payloads(result.sort_by("row_no")["msg_value"].to_pylist(), typed_events)


def publish_event_messages(result: pa.Table, data_dir: str) -> None:
    keys_sql = "SELECT row_no, coalesce(user_id, '') AS msg_key FROM export_rows"
    _assert_columns_match_sql(result, data_dir, keys_sql)
    _assert_columns_match_sql(result, data_dir, load_sql("typed_events"))
    _assert_payloads(result["msg_value"].to_pylist(), result)
    invalid_positions_sql = """
        FROM result QUALIFY msg_partition NOT IN (0, 1, 2)
            OR msg_partition <> min(msg_partition) OVER (PARTITION BY msg_key)
            OR msg_offset + 1 <> row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            OR msg_offset <= lag(msg_offset) OVER (PARTITION BY msg_key ORDER BY row_no)
    """
    _assert_no_violations(data_dir, invalid_positions_sql, result)


def stream_batch_profile(result: pa.Table, data_dir: str) -> None:
    totals_sql = "SELECT event_type, sum(COLUMNS('n_.*'))::BIGINT FROM result GROUP BY event_type"
    totals = run_sql(data_dir, totals_sql, result=result)
    assert_same_rows(totals, run_sql(data_dir, load_sql("stream_smoke_profile")))


def stream_silver_dedup(result: pa.Table, data_dir: str) -> None:
    keys_sql = f"SELECT {', '.join(EVENT_KEY)} FROM ({load_sql('cleaned_events')})"
    _assert_columns_match_sql(result, data_dir, keys_sql)
    unexpected_rows_sql = f"""
        FROM result EXCEPT
        SELECT * EXCLUDE (ingested_at, kafka_partition, kafka_offset)
        FROM bronze_events
        JOIN (SELECT * EXCLUDE (category_code) FROM ({load_sql("category_levels")}))
            USING (kafka_partition, kafka_offset)
        WHERE {load_sql("valid_row")}
    """
    _assert_no_violations(data_dir, unexpected_rows_sql, result)


def bronze_compaction(result: pa.Table, data_dir: str) -> None:
    partition_stats_sql = """
        SELECT event_date, count(*) AS n_rows, count(*) AS n_positions,
            min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
        FROM bronze_events GROUP BY event_date
    """
    _assert_columns_match_sql(result, data_dir, partition_stats_sql)
    invalid_file_counts_sql = (
        "FROM result WHERE files_after < 1 OR files_after > 1 AND bytes_after < 32e6"
    )
    _assert_no_violations(data_dir, invalid_file_counts_sql, result)


def approx_active_users(result: pa.Table, data_dir: str) -> None:
    exact_counts_sql = """
        SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, category_l1,
            count(*) AS n_events, count(DISTINCT user_id) AS users
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM silver_events)
        WHERE event_date IS NOT NULL GROUP BY ALL
    """
    _assert_columns_match_sql(
        result, data_dir, f"SELECT * EXCLUDE (users) FROM ({exact_counts_sql})"
    )
    out_of_tolerance_sql = f"""
        FROM result JOIN ({exact_counts_sql}) AS truth USING (grain, period_start)
        WHERE result.category_l1 IS NOT DISTINCT FROM truth.category_l1
            AND abs(approx_users - users) > greatest(0.05 * users, 2)
    """
    _assert_no_violations(data_dir, out_of_tolerance_sql, result)


def approx_price_quantiles(result: pa.Table, data_dir: str) -> None:
    price_ranges_sql = """
        SELECT category_l1, event_type, count(*) AS n_events,
            min(price) AS min_price, max(price) AS max_price
        FROM silver_events GROUP BY ALL
    """
    _assert_columns_match_sql(result, data_dir, price_ranges_sql)
    out_of_tolerance_sql = """
        SELECT estimates.*
        FROM (
            SELECT *, unnest([p25, p50, p75, p99]) AS estimate, unnest([0.25, 0.5, 0.75, 0.99]) AS q
            FROM result
        ) AS estimates
        JOIN silver_events USING (event_type)
        WHERE estimates.category_l1 IS NOT DISTINCT FROM silver_events.category_l1
        GROUP BY ALL
        HAVING NOT bool_or(price = estimate)
            OR count(*) FILTER (price < estimate) > (q + 0.005) * n_events + 1
            OR count(*) FILTER (price <= estimate) < (q - 0.005) * n_events - 1
    """
    _assert_no_violations(data_dir, out_of_tolerance_sql, result)


def approx_hot_keys(result: pa.Table, data_dir: str) -> None:
    violations_sql = """
        WITH truth AS (
            SELECT key_name, key_value, count(*) AS n, sum(count(*)) OVER (PARTITION BY key_name) AS total
            FROM (UNPIVOT bronze_events ON user_id, product_id INTO NAME key_name VALUE key_value)
            GROUP BY key_name, key_value
        )
        FROM truth FULL JOIN result USING (key_name, key_value)
        WHERE CASE WHEN approx_rows IS NULL THEN n >= 0.005 * total
            ELSE n IS NULL OR n < 0.004 * total OR n_rows <> total
                OR abs(approx_rows - n) > ceil(0.001 * total) END
    """
    _assert_no_violations(data_dir, violations_sql, result)


def approx_audience_overlap(result: pa.Table, data_dir: str) -> None:
    sql = "SELECT category_l1, list(DISTINCT user_id) FROM silver_events GROUP BY 1"
    rows = zip(*run_sql(data_dir, sql).to_pydict().values())
    audiences = {
        category: set(users) for category, users in rows if category is not None
    }
    actual = list(zip(*result.to_pydict().values()))
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_intersection in actual:
        exact_union = len(audiences[a] | audiences[b])
        assert 0 <= approx_intersection <= approx_union
        assert abs(approx_union - exact_union) <= max(2, 0.05 * exact_union)
        assert abs(approx_intersection - len(audiences[a] & audiences[b])) <= max(
            2, 0.05 * exact_union
        )


def power_iteration(
    source: np.ndarray, target: np.ndarray, weight: np.ndarray
) -> dict[int, float]:
    """Compute reference PageRank scores for a weighted graph by power iteration."""
    nodes, node_indices = np.unique(
        np.concatenate([source, target]), return_inverse=True
    )
    source, target = np.split(node_indices, 2)
    n = len(nodes)
    out_degree = np.bincount(source, weight, n)
    scores = np.ones(n) / max(n, 1)
    for _ in range(250 if n else 0):
        contributions = np.bincount(
            target, scores[source] * weight / out_degree[source], n
        )
        scores = 0.15 / n + 0.85 * (contributions + scores[out_degree == 0].sum() / n)
    return dict(zip(nodes.tolist(), scores))


def product_browse_rank(result: pa.Table, data_dir: str) -> None:
    degrees_sql = f"""
        SELECT product_id,
            coalesce(sum(weight) FILTER (product_id = target), 0)::BIGINT AS moves_in,
            coalesce(sum(weight) FILTER (product_id = source), 0)::BIGINT AS moves_out
        FROM (SELECT *, unnest([source, target]) AS product_id FROM {_PRODUCT_TRANSITIONS_SQL}) GROUP BY product_id
    """
    _assert_columns_match_sql(result, data_dir, degrees_sql)
    expected = power_iteration(
        *(c.to_numpy() for c in run_sql(data_dir, _PRODUCT_TRANSITIONS_SQL).columns)
    )
    for row in result.to_pylist():
        assert math.isclose(row["score"], expected[row["product_id"]], rel_tol=1e-9)


def product_browse_communities(result: pa.Table, data_dir: str) -> tuple | None:
    degrees_sql = f"""
        SELECT product_id, sum(weight)::BIGINT AS n_moves
        FROM (SELECT weight, unnest([source, target]) AS product_id FROM {_PRODUCT_TRANSITIONS_SQL}) GROUP BY product_id
    """
    _assert_columns_match_sql(result, data_dir, degrees_sql)
    invalid_communities_sql = """
        FROM result WINDOW members AS (PARTITION BY community_id)
        QUALIFY community_id <> min(product_id) OVER members OR community_size <> count(*) OVER members
    """
    _assert_no_violations(data_dir, invalid_communities_sql, result)
    edges = run_sql(data_dir, _PRODUCT_TRANSITIONS_SQL).to_pandas()
    if edges.weight.sum() < 2_000:
        return None

    def compute_modularity(labels_sql: str) -> float:
        labels = dict(
            zip(*run_sql(data_dir, labels_sql, result=result).to_pydict().values())
        )
        src_labels, dst_labels = (
            edges[column].map(lambda p: str(labels.get(p)))
            for column in ("source", "target")
        )
        weights = edges.weight / edges.weight.sum()
        volumes = (
            weights.groupby(src_labels)
            .sum()
            .add(weights.groupby(dst_labels).sum(), fill_value=0)
            / 2
        )
        return weights[src_labels == dst_labels].sum() - (volumes**2).sum()

    modularity = compute_modularity("SELECT product_id, community_id FROM result")
    baseline_modularity = compute_modularity(
        _build_product_mode_sql("category_l1", "category_l1 IS NOT NULL")
    )
    assert modularity >= 0.9 * baseline_modularity
    return modularity, baseline_modularity


def _assert_beats_baseline(
    rows: pd.DataFrame, baseline: str, outcome: str
) -> tuple | None:
    assert rows.score.between(0, 1).all()
    if min(rows[outcome].sum(), (~rows[outcome]).sum()) < 150:
        return None
    auc_scores = tuple(
        area_under_curve(rows[column], rows[outcome]) for column in ("score", baseline)
    )
    assert auc_scores[0] >= auc_scores[1]
    return auc_scores


def session_purchase_propensity(result: pa.Table, data_dir: str) -> tuple | None:
    expected_sql = f"""
        SELECT user_id, user_session,
            count(*) FILTER (opens AND event_type = 'cart') AS opening_carts,
            bool_or(event_type = 'purchase') AS purchased
        FROM (
            SELECT *, ts <= min(ts) OVER (PARTITION BY user_id, user_session) + INTERVAL 2 MINUTE AS opens
            FROM {_SESSIONS_SQL}
        )
        GROUP BY user_id, user_session
        HAVING min(ts) >= TIMESTAMP '2019-10-25' AND NOT bool_or(opens AND event_type = 'purchase')
    """
    _assert_columns_match_sql(result, data_dir, expected_sql)
    rows = result.to_pandas()
    if auc_scores := _assert_beats_baseline(rows, "opening_carts", "purchased"):
        assert abs(rows.score.mean() - rows.purchased.mean()) <= 0.03
    return auc_scores


def user_return_prediction(result: pa.Table, data_dir: str) -> tuple | None:
    expected_sql = """
        SELECT user_id,
            count(DISTINCT event_date) FILTER (event_date < DATE '2019-10-25') AS active_days,
            bool_or(event_date BETWEEN DATE '2019-10-25' AND DATE '2019-10-31') AS returned
        FROM silver_events GROUP BY user_id HAVING active_days > 0
    """
    _assert_columns_match_sql(result, data_dir, expected_sql)
    return _assert_beats_baseline(result.to_pandas(), "active_days", "returned")


def product_recommendations(result: pa.Table, data_dir: str) -> tuple | None:
    interactions_sql = f"(SELECT DISTINCT user_id, product_id FROM {_HISTORY_SQL})"
    ranks_sql = f"""
        SELECT user_id, unnest(generate_series(1, least(10, unseen)))::INTEGER AS place
        FROM (
            SELECT user_id, (SELECT count(DISTINCT product_id) FROM {interactions_sql}) - count(*) AS unseen
            FROM {interactions_sql} GROUP BY user_id
        )
    """
    _assert_columns_match_sql(result, data_dir, ranks_sql)
    _assert_no_violations(
        data_dir,
        f"FROM result SEMI JOIN {interactions_sql} USING (user_id, product_id)",
        result,
    )
    _assert_no_violations(
        data_dir, f"FROM result ANTI JOIN {interactions_sql} USING (product_id)", result
    )
    invalid_rankings_sql = """
        FROM result QUALIFY NOT isfinite(score)
            OR score > lag(score) OVER (PARTITION BY user_id ORDER BY place)
            OR count(*) OVER (PARTITION BY user_id, product_id) > 1
    """
    _assert_no_violations(data_dir, invalid_rankings_sql, result)
    popularity_baseline_sql = f"""(
        FROM (SELECT DISTINCT user_id FROM {interactions_sql})
        JOIN (SELECT product_id, count(*) AS fans FROM {interactions_sql} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 500)
            ON true
        ANTI JOIN {interactions_sql} USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fans DESC, product_id) <= 10
    )"""

    def count_users_with_hits(recommendations_sql: str) -> int:
        holdout_sql = "(FROM silver_events WHERE event_date >= DATE '2019-10-25')"
        sql = f"SELECT DISTINCT user_id FROM {recommendations_sql} JOIN {holdout_sql} USING (user_id, product_id)"
        return len(run_sql(data_dir, sql, result=result))

    model_hits = count_users_with_hits("result")
    baseline_hits = count_users_with_hits(popularity_baseline_sql)
    assert model_hits > baseline_hits or baseline_hits < 40
    return model_hits, baseline_hits


def _compute_inertia_and_assignments(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the within-cluster sum of squares and the label of each point's nearest centroid."""
    clusters = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), np.searchsorted(clusters, labels)
    ]
    return assigned_sq_distances.sum(), clusters[sq_distances.argmin(axis=1)]


def user_behaviour_segments(result: pa.Table, data_dir: str) -> tuple | None:
    counts_sql = f"""
        SELECT * EXCLUDE (revenue) FROM (
            SELECT user_id, {load_sql("funnel_totals")}, count(DISTINCT event_date) AS active_days
            FROM silver_events GROUP BY user_id
        )
    """
    _assert_columns_match_sql(result, data_dir, counts_sql)
    if not len(result):
        return None
    users = result.to_pandas()
    log_features = np.log1p(
        users[["views", "carts", "purchases", "active_days"]].to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / np.maximum(
        log_features.std(axis=0), 1e-9
    )
    unique_points = np.unique(points, axis=0)
    assert set(users.segment) == set(range(min(5, len(unique_points))))
    inertia, nearest_clusters = _compute_inertia_and_assignments(
        points, users.segment.to_numpy()
    )
    assert (nearest_clusters == users.segment).mean() >= 0.95
    if len(users) < 400:
        return None

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(
            unique_points, 5, replace=False
        )
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            cost, labels = _compute_inertia_and_assignments(points, labels)
        return cost

    baseline_inertia = min(map(compute_kmeans_inertia, range(15)))
    assert inertia <= 1.25 * baseline_inertia
    return inertia, baseline_inertia


def category_demand_forecast(result: pa.Table, data_dir: str) -> tuple | None:
    expected_sql = """
        SELECT category_l1, day AS event_date,
            count(*) FILTER (event_date = day) AS actual_views,
            count(*) FILTER (event_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-24') / 24
                AS baseline_views
        FROM (SELECT *, DATE '2019-10-25' + unnest(range(7))::INTEGER AS day FROM silver_events)
        WHERE event_type = 'view' AND category_l1 IS NOT NULL
        GROUP BY category_l1, day HAVING baseline_views > 0
    """
    _assert_columns_match_sql(result, data_dir, expected_sql)
    daily = result.to_pandas()
    assert np.isfinite(daily.forecast_views).all() and (daily.forecast_views >= 0).all()
    if daily.baseline_views.sum() * 24 / 7 < 5_000:
        return None
    errors = [
        (daily[column] - daily.actual_views).abs().sum()
        for column in ("forecast_views", "baseline_views")
    ]
    assert errors[0] < errors[1]
    return tuple(errors)


def product_category_prediction(result: pa.Table, data_dir: str) -> tuple | None:
    labels_sql = _build_product_mode_sql("category_l1", "category_l1 <> ''")
    expected_sql = f"""
        SELECT product_id, usual AS known_l1
        FROM (SELECT DISTINCT product_id FROM silver_events) LEFT JOIN {labels_sql} USING (product_id)
        WHERE usual IS NULL OR product_id % 5 = 0
    """
    _assert_columns_match_sql(result, data_dir, expected_sql)
    train_labels = _query_to_pandas(
        data_dir, f"FROM {labels_sql} WHERE product_id % 5 <> 0", result
    ).usual
    assert set(result["predicted_l1"].to_pylist()) <= (set(train_labels) or {None})
    holdout = result.to_pandas().dropna()
    if len(holdout) < 50:
        return None
    accuracy = (holdout.known_l1 == holdout.predicted_l1).mean()
    baseline_accuracy = (holdout.known_l1 == train_labels.mode()[0]).mean()
    assert accuracy > baseline_accuracy
    return accuracy, baseline_accuracy


def product_session_vectors(result: pa.Table, data_dir: str) -> float | None:
    counts_sql = f"""
        SELECT product_id, count(DISTINCT (user_id, user_session)) AS n_sessions
        FROM {_SESSIONS_SQL} GROUP BY product_id HAVING n_sessions >= 5
    """
    _assert_columns_match_sql(result, data_dir, counts_sql)
    for vector in result["embedding"].to_pylist():
        assert len(vector) == 32 and math.isclose(math.hypot(*vector), 1)
    categories_sql = _build_product_mode_sql("category_id", "category_id IS NOT NULL")
    sql = f"FROM result JOIN {categories_sql} USING (product_id) WHERE n_sessions >= 20"
    frequent_products = _query_to_pandas(data_dir, sql, result)
    if len(frequent_products) < 500:
        return None
    vectors = np.stack(frequent_products.embedding)
    nearest_neighbours = (
        vectors @ vectors.T - 3 * np.eye(len(frequent_products))
    ).argmax(axis=1)
    agreement = (
        frequent_products.usual.to_numpy()[nearest_neighbours]
        == frequent_products.usual
    ).mean()
    assert agreement >= 0.4
    return agreement


def session_anomaly_scores(result: pa.Table, data_dir: str) -> tuple | None:
    expected_sql = f"""
        SELECT user_id, user_session, views + carts + purchases AS n_events, n_products, duration_seconds
        FROM ({load_sql("session_summary")})
    """
    _assert_columns_match_sql(result, data_dir, expected_sql)
    sessions = result.to_pandas()
    assert (
        np.isfinite(sessions.anomaly_score).all()
        and (sessions.anomaly_score >= 0).all()
    )
    if len(sessions) < 1_000:
        return None
    # The most active account is a bot. User IDs are not model features, so this label does not leak.
    is_bot = sessions.user_id == sessions.groupby("user_id").n_events.sum().idxmax()
    auc = area_under_curve(sessions.anomaly_score, is_bot)
    assert auc >= 0.8 and sessions.is_unusual.mean() <= 0.1
    return auc, sessions.is_unusual.mean()
