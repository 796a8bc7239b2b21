import pytest

from starfold.plans import dimensions, warehouse
from starfold.plans.statements import statement
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["customer", "currency", "employee", "account"])
def test_dimension_matches_oracle(spark, sf01, scratch, name):
    job = getattr(dimensions, f"{name}_dimension_load")
    df = job(spark, sf01, warehouse=scratch)
    assert_same(df, sf01, statement(f"{name}_dimension_load"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_fact_matches_statement(spark, data_dir, scratch, folder):
    source = f"{data_dir}/{folder}"
    df = warehouse.account_month_fact_load(spark, source, warehouse=scratch)
    assert_same(df, source, statement("account_month_fact_load"))
