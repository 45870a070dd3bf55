"""DataFrame -> DataFrame operators. Each one is declarative so Catalyst can
push filters and prune columns through it."""
