"""The sales models as logical plans: DataFrame transformations that write no tables."""
