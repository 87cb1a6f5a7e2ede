"""Forecasting models over the labelled feature matrix.

Tree ensembles, boosted trees and logistic models are MLlib estimators tuned
with ``CrossValidator`` on a fold column. Methods MLlib lacks (lasso with exact
optimality, PLS, shrunk LDA, PCA with a fixed sign convention) are fitted from
sufficient statistics gathered in one distributed pass; only p x p matrices
reach the driver, and scoring runs in tasks.
"""
