import pytest
from yardline.plans import checks


def test_star_constraints_clean_build(spark, sf_dir):
    assert checks.check_star_constraints(spark, sf_dir).count() == 0


def test_reconcile_is_ok(spark, sf_dir):
    assert all(r.ok for r in checks.reconcile_fact(spark, sf_dir).collect())
