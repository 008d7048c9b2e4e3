"""Transform raw nodes, ways and relations into the typed, projected layers that the address build reads."""
