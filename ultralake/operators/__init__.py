"""DataFrame transformations that are independent of table storage.

Most are lazy. Those that reuse an intermediate result materialize it eagerly in scratch storage.
"""
