"""Model evaluation metrics and reports.

Functions here take scored orders: a `score` in [0, 1] and the 0/1 label `returned`. Those with a
`by` argument group by those columns (e.g. model, month, slice or experiment) and evaluate all groups at once.
"""
