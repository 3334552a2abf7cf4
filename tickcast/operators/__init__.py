"""DataFrame operators over many series at once, keyed by ``ticker`` by default."""
