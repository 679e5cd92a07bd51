"""Small tables in which nearly every row is an edge case.

All data is synthetic, including the truncated files and the paths that attempt directory
traversal.
"""

from __future__ import annotations

import random

from tests import pictures
from tests.pictures import random_pixels
from tests.tables import at, make_box_parquet, parquet, tar, upload

NAN, INF = float("nan"), float("inf")
# The NFC and NFD forms of one word, and two characters that sort in reverse order in UTF-16.
COMPOSED = "caf\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "cafe\N{COMBINING ACUTE ACCENT}"
WIDE_CHARS = ["\N{FULLWIDTH LATIN SMALL LETTER Z}", "\N{CAT FACE}"]
NAMES = [None, "", "cat", "Cat", "cat ", "dog", COMPOSED, DECOMPOSED, *WIDE_CHARS]
HOUR_OFFSETS = [-900, -25, -24, -1, 0, 0, 1, 23, 24, 25, 300]

PALETTE = random_pixels(128, 1, 3, seed=9)
VALID_IMAGES = [
    pictures.jpeg(40, 30),
    pictures.jpeg(1, 1, (76, 85, 255)),
    pictures.jpeg(9, 17, (200,)),
    pictures.png(random_pixels(50, 40, 3)),
    pictures.png(random_pixels(2, 1, 3)),
    pictures.png(random_pixels(7, 5, 1), 0),
    pictures.png(random_pixels(6, 5, 2), 4),
    pictures.png(random_pixels(31, 20, 4), 6),
    pictures.png(random_pixels(3, 8, 1, levels=128), 3, PLTE=PALETTE.tobytes()),
    pictures.gif(random_pixels(5, 4, 1, levels=128), PALETTE),
    pictures.bmp(random_pixels(5, 6, 3)),
    pictures.tiff(random_pixels(4, 7, 3), 2),
    pictures.tiff(random_pixels(8, 2, 1), 1),
]
CORRUPT_IMAGES = [
    b"",
    b"<html>",
    bytes(64),
    *(file[: len(file) // 2] for file in VALID_IMAGES[::3]),
]
VALID_FILENAMES = [
    "a.jpg",
    "A.JPG",
    "b.png",
    "_c.jpeg",
    ".d.gif",
    ".bmp",
    "e%20[1]:*.tiff",
    "f\n.jpg",
]
VALID_FILENAMES += [f"{COMPOSED}.jpg", f"{DECOMPOSED}.jpg", "x" * 251 + ".jpg"]
VALID_FILENAMES += ["g.tif", "h.jpg\n", "i.gz"]
INVALID_FILENAMES = [None, "", ".", "..", "sub/a.jpg", "/a.jpg", "../a.jpg", "n\0.jpg"]
INVALID_FILENAMES += ["é" * 126 + ".jpg"]
COORDINATES = [0.0, 1.0, 2.5, 3.0, 5.0, 12.0, 30.0, 40.0] * 3 + [
    -4.5,
    1e12,
    NAN,
    INF,
    None,
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = {
        **_generate_hub_tables(rng),
        **_generate_catalog_tables(rng),
        **_generate_store_tables(rng),
        **_generate_saved_tables(rng),
        **_generate_archive_tables(rng),
    }
    return {**tables, "unpacked_files": _generate_unpacked_files()}


def _generate_unpacked_files():
    labels = parquet(
        label=["cat", None, "cat"], more=[1, 2, 3], filename=["a", None, "a"]
    )
    boxes = make_box_parquet(
        ("a", 1, 0.5, None, NAN, None), ("b", 2**60, -INF, None, 4.0, None)
    )
    contents = {
        "_a/.b=1/%20[1]/image_annotations.parquet": labels,
        "_a/.b=1/%20[1]/object_annotations.parquet": boxes,
        "cut/image_annotations.parquet": labels[:-9],
        "cut/object_annotations.parquet": b"",
        "cut/Image_annotations.parquet": labels,
        "typed/image_annotations.parquet": parquet(filename=[b"a"], label=["cat"]),
        "typed/object_annotations.parquet": make_box_parquet(
            ("a", "1", 2, 3, 4, "ear")
        ),
    }
    for part in (
        "0.parquet",
        "_1.parquet",
        ".2.parquet",
        "3.parquet.tmp",
        "deep/4.parquet",
    ):
        contents[f"parts/object_annotations.parquet/{part}"] = boxes
    contents["parts/object_annotations.parquet/image_annotations.parquet"] = labels
    return [
        {
            "folder": path.rpartition("/")[0],
            "filename": path.rpartition("/")[2],
            "content": content,
        }
        for path, content in contents.items()
    ]


def _generate_hub_tables(rng):
    class_options = {"label_key": "genre", "class_names": ["cat", None, "", "cat"]}
    box_options = {"bbox_key": "regions", "bbox_label_names": ["ear", "paw", "tail"]}
    dataset_specs = {
        "ann/zero": (
            {**class_options, **box_options, "num_images": 9, "image_key": "Images"},
            [0, 1, -1, 2] * 3 + [3],
        ),
        "ann/one": (
            {**box_options, "save_path": "deep/er/one", "config_name": "96 px"},
            [1, 2, 3],
        ),
        "bob/one": (
            {**box_options, "label_key": "", "save_path": "", "num_images": 1},
            [1, 3],
        ),
        "bob/gaps": (
            {**box_options, "bbox_label_names": ["ear", None, "tail"]},
            [2] * 9 + [1, None, -4, 2**62],
        ),
        "bob/nameless": (
            {**box_options, "bbox_label_names": [], "label_key": "label"},
            [1],
        ),
        "bare": (
            {
                **class_options,
                "bbox_label_names": ["ear"],
                "num_images": 0,
                "dataset_name": "",
            },
            [1, 2],
        ),
        f"{COMPOSED}/a+b [1]": (
            {**class_options, "num_images": -1, "save_path": "../up"},
            [0],
        ),
        "cy/shared": (
            {
                **class_options,
                **box_options,
                "num_images": 10**10,
                "save_path": "ann/zero",
            },
            [0, 1],
        ),
        "cy/unlisted": (None, [1, 2]),
    }
    rows, row_id = [], -70_000
    for dataset_id, (_, categories) in dataset_specs.items():
        for _ in range(40):
            row_id += rng.choice([1, 1, 2, 70_000, 2**41])
            content = rng.choice(VALID_IMAGES * 4 + CORRUPT_IMAGES + [None])
            image = {
                "bytes": content,
                "path": rng.choice(VALID_FILENAMES * 2 + INVALID_FILENAMES),
            }
            n_boxes = rng.randrange(4)
            objects = {
                "bbox": _maybe_null(
                    rng, [_random_box(rng, COORDINATES) for _ in range(n_boxes)]
                ),
                "category": _maybe_null(
                    rng,
                    rng.choices(categories, k=n_boxes + rng.choice([0, 0, 0, 1, -1])),
                ),
            }
            rows.append(
                {
                    "row_id": row_id,
                    "dataset_id": dataset_id,
                    "split": rng.choice(
                        ["train", "test", "validation", "_extra/1", "Zoo", ""]
                    ),
                    "image": _maybe_null(rng, image),
                    "label": rng.choice([0, 2, 3] * 5 + [1, 4, -1, None, 2**32]),
                    "objects": _maybe_null(rng, objects),
                }
            )
    rng.shuffle(rows)
    datasets = [
        {"dataset_id": name, **options}
        for name, (options, _) in dataset_specs.items()
        if options
    ]
    return {
        "hub_images": rows,
        "hub_datasets": [*datasets, {"dataset_id": "cy/empty", **box_options}],
    }


def _generate_catalog_tables(rng):
    prefixes = ["LEAF", "harbor_1", "x-lab/reef", "v1.2", COMPOSED, *WIDE_CHARS]
    ids = ["ann/zero", "ann/one", "bare", "cy/unlisted"]
    ids += [f"{rng.choice(prefixes)}/{index}" for index in range(70)]
    tasks = ["image-classification"] * 3 + [
        "object-detection",
        "image-segmentation",
        "",
        "a:b",
    ]
    tags = [f"task_categories:{task}" for task in tasks] + [
        "modality:image",
        "Task_categories:x",
    ]
    listings = []
    for entry_id in ids:
        for hours in rng.sample(sorted(set(HOUR_OFFSETS)), rng.randint(1, 3)):
            n_sources = rng.choice([0, 1, 1, 1, 1, 2, 3])
            sources = rng.choices([*ids, "original", entry_id], k=n_sources)
            sampled_tags = rng.choices(tags + [None, "", ":"], k=rng.randrange(5))
            listing = {
                "id": entry_id,
                "sha": rng.choice([None, "a1", "b2"]),
                "last_modified": _maybe_null(rng, at(rng.choice(HOUR_OFFSETS))),
                "private": rng.choice([None, False, False, True]),
                "disabled": rng.choice([None, False, False, False, True]),
                "downloads": rng.choice([None, 0, 5, 5, 2**40]),
                "likes": rng.choice([None, 1, 2]),
                "tags": _maybe_null(
                    rng, sampled_tags + [f"source_datasets:{s}" for s in sources]
                ),
                "listed_at": at(hours),
            }
            listings += [listing] * rng.choice([1, 1, 3])
    rng.shuffle(listings)
    return {"hub_catalog": listings}


def _generate_store_tables(rng):
    dataset_ids = [
        "it's",
        "it's",
        "it's",
        "it's ",
        "007",
        "",
        f"a/b={COMPOSED}%20*",
        "unlisted",
    ]
    uris = [
        None,
        "",
        "x.jpg",
        "/x.jpg",
        "a/x.",
        "a/.hidden",
        "a/v1.2/noext",
        "a\n/b\n.c\n",
        "s/",
    ]
    uris += [f"blob://host.example/{name}" for name in VALID_FILENAMES]
    images = [
        {
            "id": f"{rng.choice('09afz')}{index}{rng.choice(WIDE_CHARS)}",
            "dataset_id": rng.choice(dataset_ids),
            "original_uri": rng.choice(uris),
            "image_uri": rng.choice([None, "", "shared", f"uri {index} "]),
            "created_at": at(rng.choice(HOUR_OFFSETS)),
        }
        for index in range(90)
    ]

    def random_image_ref():
        image = rng.choice(images + [{"id": "deleted", "dataset_id": "orphans"}] * 3)
        dataset_id = (
            image["dataset_id"] if rng.random() < 0.9 else rng.choice(dataset_ids)
        )
        created_at = at(rng.choice(HOUR_OFFSETS + HOUR_OFFSETS[:4] * 9))
        return {
            "image_id": image["id"],
            "dataset_id": dataset_id,
            "created_at": created_at,
        }

    labels = [
        {
            **random_image_ref(),
            "id": f"label {index}" if index else "",
            "type": rng.choice(["IMAGE"] * 4 + ["OBJECT"] * 8 + ["object", "IMAGE "]),
            "category_display_name": rng.choice(NAMES),
            "bounding_box": _random_box(rng, [0, 1, 1, 1, 2, 2, 2, 7, -3, 2**40, None]),
            "source": rng.choice(["user", "user", "model", "Model", None]),
        }
        for index in range(400)
    ]
    issues = []
    for _ in range(400):
        label = rng.choice(labels)
        issue = {
            **(label if rng.random() < 0.8 else random_image_ref()),
            "type_id": rng.choice([1, 1, 2, 3, 3, 9, None]),
            "confidence": rng.choice(
                [0.0, 0.25, 0.5, 0.5, 1.0, -2.0, NAN, INF, -INF, None]
            ),
            "description": rng.choice(NAMES),
            "issue_subject_id": rng.choice([None] * 50 + ["", *map(str, range(60))]),
            "cause": rng.choice([None] * 6 + [label["id"]] * 5 + ["", "gone"]),
            "created_at": random_image_ref()["created_at"],
        }
        issues += [issue] * rng.choice([1, 1, 1, 2])
    sources = {
        "it's": "ann/zero",
        "007": "ann/zero",
        "": None,
        "new": "bare",
        "it's ": "gone",
    }
    return {
        "store_images": images,
        "store_labels": labels,
        "store_image_issues": issues,
        "store_issue_type": [
            {"id": type_id, "name": name}
            for type_id, name in enumerate(["dark", "blur", "twin", "blur"])
        ],
        "store_datasets": [
            {
                "id": key,
                "name": "upload",
                "hub_dataset_id": source,
                "created_at": at(len(key)),
            }
            for key, source in sources.items()
        ],
    }


def _generate_saved_tables(rng):
    folders = ["a", "a/b c (2)", f"_x/.y/{COMPOSED}%20[1]/deep/er", "archives"]
    names = [
        *VALID_FILENAMES,
        "object_annotations.parquet",
        "image_annotations.parquet",
    ]
    files = [
        {"folder": folder, "filename": name, "content": _random_image(rng)}
        for folder in folders
        for name in rng.sample(names, 13)
    ]
    boxes = []
    for _ in range(160):
        coords = dict(
            zip(("col_x", "row_y", "width", "height"), rng.choices(COORDINATES, k=4))
        )
        file_key = {"folder": rng.choice(folders), "filename": rng.choice(names)}
        boxes += [{**file_key, **coords, "label": rng.choice(NAMES)}] * rng.choice(
            [1, 1, 2]
        )
    return {"saved_files": files, "saved_boxes": boxes}


def _generate_archive_tables(rng):
    names = [*VALID_FILENAMES, "sub/a.jpg", "../out.jpg", "/root.jpg", "./a.jpg", "sub"]
    names += ["y" * 300 + ".png"]
    contents = []
    for _ in range(14):
        members = [(".", None), ("link.jpg", "a.jpg")]
        for name in rng.choices(names, k=rng.randrange(14)):
            members.append((name, _random_image(rng)))
        candidate_names = [name for name, _ in members] + [None, "gone.jpg"]
        filenames = rng.choices(candidate_names, k=rng.randrange(9))
        labels = parquet(
            filename=filenames,
            label=rng.choices(NAMES, k=len(filenames)),
            more=filenames,
        )
        coords = rng.choice([COORDINATES, [1, 4, 9, -2]])
        boxes = [
            (name, *rng.choices(coords, k=4), rng.choice(NAMES)) for name in filenames
        ]
        for kind, valid_file in (
            ("image", labels),
            ("object", make_box_parquet(*boxes)),
        ):
            variants = [valid_file] * 9 + [
                valid_file[:40],
                b"",
                parquet(),
                parquet(filename=["a.jpg"]),
            ]
            tables = rng.choices(variants, k=rng.choice([0, 1, 1, 2]))
            members += [(f"{kind}_annotations.parquet", table) for table in tables]
        contents.append(
            tar(*((rng.choice(["", "./"]) + name, body) for name, body in members))
        )
    valid_tar = tar(("a.jpg", bytes(700)), ("b.jpg", b"1"))
    contents += [
        b"",
        b"<html>" * 200,
        tar(),
        valid_tar[:900],
        valid_tar[:1600],
        valid_tar[:1536],
    ]
    dataset_names = ["cats", "Cats", ""]
    uploads = [
        upload(
            f"../inbox/{index}.tar",
            content,
            rng.choice([0, 1]),
            rng.choice(dataset_names),
        )
        for index, content in enumerate(contents)
    ]
    return {
        "bundle_archives": [
            *uploads,
            upload("/only broken.tar", b"no tar", name="lost"),
        ]
    }


def _random_image(rng):
    return rng.choice(VALID_IMAGES * 2 + CORRUPT_IMAGES)


def _random_box(rng, values):
    return _maybe_null(rng, rng.choices(values, k=rng.choice([4] * 20 + [0, 3, 5])))


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value
