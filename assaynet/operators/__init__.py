"""DataFrame transformations.

Shared column conventions: ``label`` is a class index, ``features`` is a vector, ``score`` is the
probability of class 1, and ``split`` is ``train`` or ``valid``. Grouping columns are passed as
``by``; if omitted, the whole DataFrame is treated as one group.
"""
