"""Reports on bikes, disruptions, service and the stop network."""
