WITH ${module_figures}
FROM module_figures
