"""Test crawler detection and filtering."""

from buycast import CrawlerRule
from buycast.functions.behavior import BROWSE, BUY
from buycast.operators.cleaning import drop_crawlers
from buycast.sources.inputs import Inputs
from tests.shops import ON_BROWSE_LIMIT, ON_BUY_LIMIT, december, make_event, write_shop
from tests.support import collect_sorted_rows


def test_keeps_users_exactly_at_either_limit(spark, odd_dir):
    heavy_users_df = drop_crawlers(Inputs(spark, odd_dir).events()).where(
        "user_id BETWEEN 900 AND 999"
    )
    assert collect_sorted_rows(heavy_users_df.select("user_id").distinct()) == [
        (ON_BROWSE_LIMIT,),
        (ON_BUY_LIMIT,),
    ]


def test_crawler_detection_can_be_limited_to_earlier_history(spark, tmp_path):
    log = [make_event(1, 1, BROWSE, 1)] * 3 + [make_event(1, 1, BUY, 9)]
    events_df = Inputs(spark, write_shop(tmp_path, behavior_log=log)).events()
    rule = CrawlerRule(2, 1)
    history_df = events_df.where(events_df["event_day"] < december(9))
    assert drop_crawlers(events_df, rule).count() == 4
    assert drop_crawlers(events_df, rule, history=history_df).count() == 0
