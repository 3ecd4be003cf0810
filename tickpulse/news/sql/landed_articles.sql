FROM landings
