"""General-purpose DataFrame operators that are independent of any table's schema.

State learned from data is stored in small immutable objects with ``fit`` and ``transform``, so
training set statistics can be saved and applied to other tables and to streams.
"""
