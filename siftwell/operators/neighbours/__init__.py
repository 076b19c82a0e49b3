"""Nearest-neighbour joins that avoid materializing a full cross join.

``cosine``
    Exact search of a corpus by cosine distance.
``inverted``
    Approximate cosine search for when both sides are large.
``euclidean``
    Exact nearest-neighbour self-join for low-dimensional points.
``tiles``
    The join shared by all three, which splits skewed cells into tiles of bounded size.
``matrices``
    The matrix operations that run within a tile.
"""
