"""Jobs that load, update and export a store. Each change to the store is committed atomically."""
