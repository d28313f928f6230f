WITH ${module_loads}
FROM added_modules
