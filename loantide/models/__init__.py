"""Inference, classifiers and model selection.

Every classifier has a `fit` method that returns a model with a `transform` method. Both take a
DataFrame with `loan_id` and a `features` array of doubles; training data also has the label `paid`.
`transform` keeps all columns and adds `predicted` and a model-specific score.
"""
