"""DataFrame -> DataFrame operators; every one takes the entity ``keys`` it groups by."""
