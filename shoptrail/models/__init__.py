"""Distributed training of purchase-intent classifiers and next-product recommenders."""
