"""DataFrame-to-DataFrame transformations.

Functions named ``with_...`` add columns and preserve all rows. Operators that take a *panel* expect
one row per market and date with finite or null values, as produced by ``panel.clean_panel`` and
``panel.align_panel``. For operators that take a ``timeline``, its partition keys replace the market
and its ordering replaces the date.
"""
