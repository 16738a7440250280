"""DataFrame -> DataFrame operators over events, the catalogue and the feed."""
