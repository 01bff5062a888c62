SELECT specieskey, gbifid, lastinterpreted FROM occurrence_export
