"""DataFrame transformations.

Most are lazy. Those that reuse an intermediate result, or need its size, eagerly materialize it to scratch storage
when they are called.
"""
