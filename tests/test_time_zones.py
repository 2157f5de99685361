"""Results do not depend on the session time zone (timestamps are zone-free)."""

import pytest

from tessera.plans import access_log, market, prices, register
from tests.conftest import data_folder

JOBS = [access_log.parse_access_log, register.company_age_years, prices.prices_from_feeds,
        market.monthly_bars]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_another_session_time_zone(spark, job):
    folder = data_folder("sf0.001")
    utc = sorted(job(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
