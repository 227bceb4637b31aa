"""Test that a matched post's text is not shuffled or stored once per subscriber.

All users, posts and queries are synthetic.
"""

import random

from tests.helpers import create_df, collect_sorted
from tests.test_batch_costs import (
    make_terms_query,
    at,
    list_visible_files,
    create_messages_df,
    spy_on,
)
from tests.test_poll_costs import get_shuffle_metric
from wordweir.sources.tables import SCHEMAS
from wordweir.streaming.delivery import AlertDelivery

N_POSTS, N_USERS, TEXT_BYTES = 100, 100, 2000


def test_alert_fan_out_does_not_shuffle_or_duplicate_post_text(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    service = AlertDelivery(spark, str(tmp_path), [])
    texts = [f"tea {rng.randbytes(TEXT_BYTES // 2).hex()}" for _ in range(N_POSTS)]
    subscribe_actions = [
        (i, f"user{i}", "subscribe", "tea", True, at(0)) for i in range(N_USERS)
    ]
    append_calls = spy_on(monkeypatch, service._alerts, "append")
    service.process(
        0,
        create_messages_df(spark, [(0, 0, make_terms_query("tea"))]),
        create_messages_df(
            spark, [(i, 1, {"text": text}) for i, text in enumerate(texts)]
        ),
        create_df(spark, SCHEMAS["user_actions"], subscribe_actions),
    )
    alerts_per_text = service.alerts().groupBy("html").count()
    assert collect_sorted(alerts_per_text.select("count")) == N_POSTS * [(N_USERS,)]
    assert get_shuffle_metric(append_calls[0][0].drop("html")) == 0
    stored_bytes = sum(
        file.stat().st_size for file in list_visible_files(tmp_path / "alerts")
    )
    assert stored_bytes < N_USERS * N_POSTS * TEXT_BYTES / 4
