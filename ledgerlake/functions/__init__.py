"""Column helpers: JSON variants, hash keys, stamps and contract predicates."""
