"""MLlib models trained on labelled product names and price history.

Each job trains on the non-holdout rows, scores all rows, saves its model under ``model`` in its
output directory and reports evaluation metrics on the holdout set.
"""
