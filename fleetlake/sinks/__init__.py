"""Writers: trusted zone, named objects, relational store, topic and key-merged serving tables."""
