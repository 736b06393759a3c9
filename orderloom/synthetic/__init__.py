"""Synthetic exports of any size, valid or with injected defects, for load tests and dry runs."""
