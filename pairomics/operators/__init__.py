"""Analysis steps implemented as DataFrame transformations.

Operators that work per comparison take ``by``, the grouping columns that identify a comparison.
"""
