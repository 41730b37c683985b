"""The main queries agree with their plain-SQL statements, row for row."""

import pytest
from strata.plans import registry_sql as S
from strata.plans import stage_queries as sq
from strata.plans.registry import Flow

from helpers import duck, same


def test_versioned_stage_equals_one_pass(spark, sf001):
    ok, *detail = same(sq.stage_customers(spark, sf001), duck(sf001, S.CURRENT_CUSTOMERS_SQL))
    assert ok, detail
    ok, *detail = same(sq.stage_addresses(spark, sf001), duck(sf001, S.CURRENT_ADDRESSES_SQL))
    assert ok, detail
