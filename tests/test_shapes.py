"""Tests that possessive regex rewrites preserve matching for values of any length."""

import re
from itertools import product
from random import Random

from rowmint.functions.shapes import make_possessive
from rowmint.functions.sql import matches


def test_possessive_patterns_match_same_values_as_originals():
    rng, rewrite_count = Random(1), 0
    atoms = [
        atom + quantifier
        for atom in ("a", "b", "c", "[ab]", "[^a]", "[b-c]")
        for quantifier in ("", "", "*", "+")
    ]
    values = [
        "".join(letters)
        for length in range(7)
        for letters in product("abc", repeat=length)
    ]
    for _ in range(1500):
        prefix, body, suffix = (
            "".join(rng.choices(atoms, k=rng.randint(min_atoms, 3)))
            for min_atoms in (0, 1, 0)
        )
        original = f"{prefix}({body}){rng.choice('*+')}{suffix}"
        if (possessive := make_possessive(original)) != original:
            rewrite_count += 1
            matched_values = [
                list(filter(re.compile(pattern).fullmatch, values))
                for pattern in (original, possessive)
            ]
            assert matched_values[0] == matched_values[1], original
    assert rewrite_count > 200


def test_possessive_patterns_match_long_values(spark, catalog):
    cases = [
        ("([a-z]+[.])*[a-z][.]z", "concat(repeat('ab.', 400), 'a.z')"),
        (catalog.methods["sentence"].shape, "concat(repeat('ab ', 100000), 'c.')"),
        (catalog.methods["paragraph"].shape, "concat(repeat('A b. ', 100000), 'C.')"),
        (
            catalog.methods["uri"].shape,
            "concat('http://', repeat('ab.', 100000), 'c/d')",
        ),
    ]
    match_exprs = (
        matches(value_expr, make_possessive(pattern)) for pattern, value_expr in cases
    )
    assert all(spark.range(1).selectExpr(*match_exprs).first())
