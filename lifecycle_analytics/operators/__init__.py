"""DataFrame-to-DataFrame operators; none collects, loops over keys or uses UDFs."""
