"""DataFrame -> DataFrame operators over the keyed monthly panel."""
