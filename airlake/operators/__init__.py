"""DataFrame -> DataFrame transforms over readings, stations and marts."""
