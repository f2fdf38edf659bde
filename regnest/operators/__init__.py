"""DataFrame operators: flattening, panels, document URLs, XBRL parsing, translation, version merge, graph loops."""
