"""Vector clustering: k-means, cluster summaries and the outlier-aware BFR algorithm.

Input DataFrames hold one point per row in a ``features`` array of finite numbers. All points must
have the same dimension.
"""
