"""DataFrame transformations that turn records into alerts.

Unless noted otherwise, each function supports both batch and streaming DataFrames.
"""
