"""The user similarity graph: edges, connected components, betweenness and community detection.

An undirected graph is a DataFrame of distinct ``src, dst`` rows with ``src < dst``.
"""
