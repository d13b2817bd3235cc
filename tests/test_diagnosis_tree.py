"""Costs by diagnosis hierarchy; all claims are made up for the test."""

from pyspark.sql import functions as F

from carelens.operators.review import diagnosis_tree_costs


def test_claims_with_several_codes_count_once_per_node(spark):
    claims = [
        (1, "A", "E11.65", 10.0), (1, "A", "E11.65", 10.0), (1, "A", "e1165", 5.0), (1, "A", "E11.9", 1.0), (1, "B", "E11", None),
        (2, "A", "E11.6", -2.5), (2, "A", "I10", 3.0), (3, "C", "E1", 7.0), (3, "C", None, 7.0),
    ]
    tree = diagnosis_tree_costs(spark.createDataFrame(claims, "claim_id long, mem_id string, primary_diagnosis string, paid_amount double"))
    assert {r.node: tuple(r)[1:] for r in tree.collect()} == {
        "E11": (None, 2, 2, 13.5, 0.0), "E116": ("E11", 2, 1, 12.5, -2.5), "E1165": ("E116", 1, 1, 15.0, 15.0),
        "E119": ("E11", 1, 1, 1.0, 1.0), "I10": (None, 1, 1, 3.0, 3.0),
    }


def test_claims_are_not_copied_to_the_levels(spark, capsys):
    """Only counts per code go to all levels: no step copies claims for its distinct counts."""
    columns = ("id AS claim_id", "string(id % 9) AS mem_id", "concat('E11', id % 5) AS primary_diagnosis", "double(id) AS paid_amount")
    tree = diagnosis_tree_costs(spark.range(100).selectExpr(*columns))
    tree.explain()
    assert "Expand" not in capsys.readouterr().out
    assert tree.agg(F.sum("own_paid")).first()[0] == sum(range(100))


def test_copies_of_a_claim_line_count_once(spark, capsys):
    """Lines are copies only if all columns agree, nulls and zeros of either sign included; few columns are passed on for that."""
    line = (1, "A", "E11", 5.0, 0.0, "x", None)
    claims = [line, line, (1, "A", "E11", 5.0, -0.0, "x", None), (1, "A", "E11", 5.0, 0.0, None, "x"), (1, "A", "E11", 5.0, None, "x", None), (2, None, "E11", None, None, None, None)]
    tree = diagnosis_tree_costs(spark.createDataFrame(claims, "claim_id long, mem_id string, primary_diagnosis string, paid_amount double, member_copay double, cpt_code string, drg_code string"))
    assert [tuple(r) for r in tree.collect()] == [("E11", None, 2, 1, 15.0, 15.0)]
    tree.explain()
    exchanges = [step for step in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in step]
    assert exchanges and not any("drg_code" in step for step in exchanges)
