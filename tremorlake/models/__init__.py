"""Models derived from the event catalog: zones, sequences, clusters, statistical fits and classifiers."""
